"""Train, save, score, compare and explain loan default classifiers with Spark ML."""
