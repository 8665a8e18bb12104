"""Adverse action reasons from a linear model, which lenders must give to declined applicants."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, sort_array

from lendlens.features.encoding import get_slot_source_columns
from lendlens.features.scaling import SCALED_COL
from lendlens.models.scoring import DefaultModel
from lendlens.schema import INPUT_COLUMNS


def compute_risk_reasons(
    model: DefaultModel, loans: DataFrame, n_reasons: int = 3
) -> DataFrame:
    """Return the inputs that most increase each loan's log-odds of default over the average loan.

    An input's ``contribution`` is its standardized value times its coefficient, summed over its
    one-hot slots. Only positive contributions are reported, so a low-risk loan may have fewer
    than ``n_reasons`` rows.
    """
    terms_by_column: dict[str, list[str]] = {name: ["0D"] for name in INPUT_COLUMNS}
    source_columns = get_slot_source_columns(model.dictionary)
    for slot, coefficient in enumerate(model.fitted.coefficients.toArray().tolist()):
        if coefficient:
            terms_by_column[source_columns[slot]].append(
                f"{SCALED_COL}[{slot}] * {coefficient!r}D"
            )
    structs_sql = ", ".join(
        f"struct({' + '.join(terms)} AS contribution, '{name}' AS column_name)"
        for name, terms in terms_by_column.items()
    )
    risk_factors = F.filter(
        expr(f"array({structs_sql})"), lambda entry: entry.contribution > 0
    )
    top_reasons = F.slice(sort_array(risk_factors, asc=False), 1, n_reasons)
    return (
        model.with_inputs(loans)
        .select("loan_id", vector_to_array(col(SCALED_COL)).alias(SCALED_COL))
        .select("loan_id", posexplode(top_reasons).alias("index", "reason"))
        .withColumn("position", col("index") + 1)
        .select("loan_id", "position", "reason.column_name", "reason.contribution")
    )
