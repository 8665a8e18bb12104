"""The portfolio's grade and amount distributions, as a table ready for charting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from lendlens.functions.buckets import AMOUNT_BANDS, Bands
from lendlens.functions.lending import parse_grade
from lendlens.operators.counting import count_by, reindex_to_domain
from lendlens.operators.materialize import create_local_dataframe
from lendlens.operators.rows import unpivot_values
from lendlens.schema import GRADES
from lendlens.sources.headered import parse_loans
from lendlens.sources.tables import write_table


def compute_grade_and_amount_distribution(
    loans: DataFrame, bands: Bands = AMOUNT_BANDS
) -> DataFrame:
    """Compute the count and percentage of every grade and every amount band in a single pass.

    Zero counts are kept. Unknown grades and out-of-range amounts are excluded from their series.
    """
    labels = {
        "grade": parse_grade(col("class")),
        "amount": bands.label_of(col("total_loan")),
    }
    counts = count_by(
        unpivot_values(loans, labels, "series", "label"), "series", "label"
    )
    rows = [("grade", label) for label in GRADES] + [
        ("amount", label) for label in bands.labels
    ]
    domain = create_local_dataframe(
        loans.sparkSession, rows, "series string, label string"
    )
    series_total = F.sum("n").over(Window.partitionBy("series"))
    pct = try_divide(100 * col("n"), series_total)
    return reindex_to_domain(counts, domain).withColumn("pct", pct)


def profile_csv(lines: DataFrame) -> DataFrame:
    """Run `compute_grade_and_amount_distribution` on CSV lines, parsing only the needed columns."""
    return compute_grade_and_amount_distribution(
        parse_loans(lines, ["total_loan", "class"])
    )


def write_profile(lines: DataFrame, output: str) -> None:
    """Profile CSV lines and write the result, overwriting any existing output."""
    write_table(profile_csv(lines), output, replace=True)
