"""Analytics on the typed loan book: segments, borrowers, trends, pricing and sketches."""
