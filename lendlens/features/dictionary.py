"""Index categories by descending frequency and encode categorical columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, desc, lit, pmod

from lendlens.functions.text import category
from lendlens.operators.counting import count_by
from lendlens.operators.lookup import find_hot_keys, salted_join
from lendlens.operators.materialize import (
    checkpoint,
    collect_if_small,
    create_local_dataframe,
)
from lendlens.operators.ordering import with_position
from lendlens.operators.rows import unpivot_values
from lendlens.schema import CATEGORY_COLUMNS

MAX_INLINE_CATEGORIES = 1000


def count_categories(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Count rows as ``n`` per ``column_name``, exact ``category`` and extra keys, in one pass."""
    category_exprs = {name: category(col(name)) for name in CATEGORY_COLUMNS}
    keys = ("column_name", "category")
    return count_by(
        unpivot_values(df, category_exprs, *keys, keep=extra_keys), *extra_keys, *keys
    )


def index_categories(counts: DataFrame) -> DataFrame:
    """Index each column's categories from 0 by descending count, breaking ties by code point."""
    ranked = with_position(counts, ["column_name"], [desc("n"), "category"])
    index = (col("position") - 1).cast("int")
    return ranked.select(*counts.columns, index.alias("category_index"))


class CategoryDictionary:
    """A category-to-index mapping that is fitted on one DataFrame and can be applied to others.

    A small dictionary is inlined in the query plan to avoid a join. One with more than
    ``max_inline`` entries is joined as a lookup table.
    """

    def __init__(self, counts: DataFrame, max_inline: int = MAX_INLINE_CATEGORIES):
        collected_rows = collect_if_small(counts, max_inline)
        self._inline: dict[str, list[str]] | None = None
        if collected_rows is None:
            self._entries = checkpoint(index_categories(counts))
            cardinalities = dict(count_by(self._entries, "column_name").collect())
            self.sizes = {name: cardinalities[name] for name in CATEGORY_COLUMNS}
        else:
            self._entries = create_local_dataframe(
                counts.sparkSession, collected_rows, counts.schema
            )
            self._inline = {name: [] for name in CATEGORY_COLUMNS}
            for entry in sorted(
                collected_rows, key=lambda entry: (-entry.n, entry.category)
            ):
                self._inline[entry.column_name].append(entry.category)
            self.sizes = {
                name: len(categories) for name, categories in self._inline.items()
            }

    @classmethod
    def fit(cls, df: DataFrame) -> "CategoryDictionary":
        """Build a dictionary from the category frequencies of the given loans."""
        return cls(count_categories(df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryDictionary":
        """Read a saved dictionary."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the category counts as Parquet. Indices are recomputed on load."""
        self._entries.drop("category_index").write.parquet(path)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` per categorical column. Unseen values map to ``sizes[column]``."""
        if self._inline is None:
            return self._join_indexes(df)
        index_exprs = {}
        for name, categories in self._inline.items():
            position = array_position(
                lit(categories).cast("array<string>"), category(col(name))
            )
            index_exprs[f"{name}_index"] = pmod(position - 1, len(categories) + 1).cast(
                "int"
            )
        return df.withColumns(index_exprs)

    def _join_indexes(self, df: DataFrame) -> DataFrame:
        encoded = df
        for name, size in self.sizes.items():
            index_col = f"{name}_index"
            join_key = {"_category": category(col(name))}
            lookup = self._entries.filter(col("column_name") == name).select(
                col("category").alias("_category"),
                col("category_index").alias(index_col),
            )
            hot_keys = find_hot_keys(df.withColumns(join_key), list(join_key))
            joined = salted_join(
                encoded.withColumns(join_key), lookup, list(join_key), hot_keys=hot_keys
            )
            encoded = joined.drop(*join_key).fillna({index_col: size})
        return encoded
