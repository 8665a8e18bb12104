"""Data quality checks to run on raw files and the loan table before downstream use."""
