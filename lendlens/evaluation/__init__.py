"""Evaluation metrics for default prediction. All are unweighted; default is the positive class."""
