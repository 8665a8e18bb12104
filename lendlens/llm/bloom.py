"""A Bloom filter built with Spark from a DataFrame of hashes and probed in tasks with NumPy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, shiftrightunsigned

# Capped at 32 MB. Past the cap, false positives increase, but there are never false negatives.
_MAX_BITS = 1 << 28
_BITS_PER_HASH = 128
_SHIFTS = (0, 12, 24, 36)


class BloomFilter:
    """Approximate membership test for a single-column DataFrame of well-mixed 64-bit hashes."""

    def __init__(self, hashes: DataFrame):
        self._n_bits = min(
            1 << (_BITS_PER_HASH * (hashes.count() + 1)).bit_length(), _MAX_BITS
        )
        hash_col = col(hashes.columns[0])
        probes = [
            shiftrightunsigned(hash_col, shift).bitwiseAND(self._n_bits - 1)
            for shift in _SHIFTS
        ]
        words = (
            hashes.select(explode(array(probes)).alias("bit"))
            .groupBy(expr("bit div 64").alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(self._n_bits // 64, "<i8")
        bitset[words["word"].to_numpy()] = words["bits"].to_numpy()
        self._bytes = bitset.view(np.uint8)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the filter."""
        candidates = np.arange(len(hashes))
        for shift in _SHIFTS:
            bits = ((hashes >> shift) & (self._n_bits - 1)).view(np.int64)
            hits = np.flatnonzero(
                (self._bytes[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1
            )
            candidates = candidates[hits]
            hashes = hashes[hits]
        return candidates
