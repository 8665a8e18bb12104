"""Credit behaviour similarity: distances, nearest-neighbour search and clustering."""
