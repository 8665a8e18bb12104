"""SQL queries over a DataFrame registered as a temporary view."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StructType,
    VariantType,
)

from lendlens.sources.csv_files import write_csv

DEFAULT_VIEW = "loan"


def run_sql(df: DataFrame, statement: str, view_name: str = DEFAULT_VIEW) -> DataFrame:
    """Register ``df`` as the temporary view ``view_name`` and run a Spark SQL statement."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(statement)


def _as_csv_value(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType | MapType | StructType | VariantType):
        return to_json(column)
    return column.cast("string") if isinstance(data_type, NullType) else column


def make_csv_compatible(df: DataFrame) -> DataFrame:
    """Serialize nested values to JSON and make duplicate column names unique, as CSV requires."""
    names: list[str] = []
    for name in df.columns:
        unique_name = name
        while unique_name.lower() in map(str.lower, names):
            unique_name = f"{unique_name}_{len(names)}"
        names.append(unique_name)
    renamed = df.toDF(*[f"column_{position}" for position in range(len(names))])
    values = [
        _as_csv_value(col(field.name), field.dataType) for field in renamed.schema
    ]
    return renamed.select(values).toDF(*names)


def save_query_result(
    df: DataFrame, statement: str, output: str, view_name: str = DEFAULT_VIEW
) -> StructType:
    """Save a query result as CSV with a header and return the schema needed to read it back.

    A statement without a result set, such as ``CREATE VIEW``, is executed but nothing is saved.
    """
    result = make_csv_compatible(run_sql(df, statement, view_name))
    if result.columns:
        write_csv(result, output, header=True)
    return result.schema
