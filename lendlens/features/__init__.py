"""Feature engineering for loans: cleaning, encoding, scaling, splitting and screening."""
