"""Standard reports over raw loan files, and SQL queries over the loan table."""
