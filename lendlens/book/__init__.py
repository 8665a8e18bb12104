"""Incremental updates to the loan book and its aggregates from the change feed."""
