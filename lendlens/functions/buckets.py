"""Two bucketing schemes for amounts: open-ended buckets after rounding, and fixed bands."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, format_string, get, lit, rint, when

# Format strings for bucket labels.
PAIR_LABEL = "(%d,%d)"
RANGE_LABEL = "%d-%d"

# At or above this magnitude, a double lacks the precision to be bucketed reliably.
_MAX_BUCKETED_AMOUNT = 1e15


def bucket_start(amount: Column, width: int) -> Column:
    """Round half to even, then floor to a multiple of ``width``, so 999.5 is bucketed as 1000.

    Returns null if the amount is missing or its magnitude is at least `_MAX_BUCKETED_AMOUNT`.
    """
    return when(
        F.abs(amount) < _MAX_BUCKETED_AMOUNT, floor(rint(amount) / width) * width
    )


def interval_label(lo: Column, hi: Column, label_format: str = PAIR_LABEL) -> Column:
    """Format a bucket's integer bounds as a label, or return null if ``lo`` is null."""
    return when(lo.isNotNull(), format_string(label_format, lo, hi))


def in_half_open_range(value: Column, lo: float, hi: float) -> Column:
    """Return whether ``lo <= value < hi``, so adjacent ranges have no overlaps or gaps."""
    return (value >= lo) & (value < hi)


@dataclass(frozen=True)
class Bands:
    """A fixed number of contiguous half-open ranges. Amounts are bucketed without rounding."""

    start: int = 0
    width: int = 2000
    count: int = 20

    @property
    def starts(self) -> range:
        """The lower bound of every band."""
        return range(self.start, self.start + self.width * self.count, self.width)

    @property
    def labels(self) -> list[str]:
        """The ``lo-hi`` label of every band."""
        return [RANGE_LABEL % (lo, lo + self.width) for lo in self.starts]

    def start_of(self, amount: Column) -> Column:
        """Return the lower bound of the amount's band, or null if it is out of range."""
        lo = floor((amount - self.start) / self.width) * self.width + self.start
        return when(in_half_open_range(amount, self.start, self.starts.stop), lo)

    def label_of(self, amount: Column) -> Column:
        """Return the label of the amount's band, or null if it is out of range."""
        band_index = (self.start_of(amount) - self.start) / self.width
        return get(lit(self.labels), band_index.cast("int"))


AMOUNT_BANDS = Bands()
