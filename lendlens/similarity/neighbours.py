"""An exact k-nearest-neighbour (kNN) join of two large tables of low-dimensional vectors.

Space is partitioned into cells with similar point counts, and both tables are shuffled by cell
twice. The first pass searches only each query's own cell, which gives an upper bound on the
distance to its k-th neighbour. The second pass searches the few cells within that radius. No point
outside it can be among the k nearest, so the result is exact even though most pairs are pruned.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from lendlens import similarity
from lendlens.operators.counting import count_by
from lendlens.operators.materialize import checkpoint, create_local_dataframe
from lendlens.operators.ordering import top_per_group
from lendlens.schema import BIGINT, DOUBLE
from lendlens.similarity.cells import SpatialPartitioner
from lendlens.similarity.tasks import KnnSearch

# Serialize the helpers with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(similarity)

_BLOCK_KEYS = ["cell", "point_part", "query_part"]
_SAMPLES_PER_CELL = 64


@dataclass(frozen=True)
class PartitionConfig:
    """Cell and task sizes for the kNN join. These affect only performance, not the result."""

    smallest_cell: int = 5_000
    usual_cell: int = 100_000
    max_cells: int = 16_384
    points_per_task: int = 2_000_000
    queries_per_task: int = 20_000


DEFAULT_PARTITION_CONFIG = PartitionConfig()


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    search: KnnSearch,
    config: PartitionConfig = DEFAULT_PARTITION_CONFIG,
) -> DataFrame:
    """Return the k nearest distinct point ids for each query, breaking ties by smallest id.

    Both tables must have finite values on all axes, and the query key must be unique. An id with
    several points uses its minimum distance. The result contains the query key, the points'
    non-axis columns (which must depend only on the id), ``distance`` and ``position``.
    """
    query_fields = queries.select(*search.query_key).schema.fields
    pair_schema = StructType(query_fields + points.drop(*search.axes).schema.fields)
    candidate_schema = _append_field(pair_schema, "distance", DOUBLE)
    # Among points with identical coordinates, only the k smallest ids can appear in the result.
    eligible = top_per_group(
        points.distinct(), search.axes, [search.point_id], search.k
    )
    points = checkpoint(eligible.drop("position"))
    n_points = points.count()
    if n_points:
        route = partial(
            search.route, _build_partitioner(points, n_points, search, config)
        )
        points_with_cell = _assign_cells(points, route)
        radius_blocks = _split_into_blocks(
            _assign_cells(queries, route), points_with_cell, config, every_point=False
        )
        queries_with_radius = _apply_per_block(
            search.add_radius,
            *radius_blocks,
            _append_field(queries.schema, "radius", DOUBLE),
        )
        search_blocks = _split_into_blocks(
            _assign_cells(queries_with_radius, route),
            points_with_cell,
            config,
            every_point=True,
        )
        candidates = _apply_per_block(search.find, *search_blocks, candidate_schema)
    else:
        candidates = create_local_dataframe(queries.sparkSession, [], candidate_schema)
    min_distances = candidates.groupBy(pair_schema.names).agg(
        F.min("distance").alias("distance")
    )
    return top_per_group(
        min_distances, search.query_key, ["distance", search.point_id], search.k
    )


def _append_field(schema: StructType, name: str, data_type: DataType) -> StructType:
    return StructType([*schema]).add(name, data_type)


def _build_partitioner(
    points: DataFrame, n_points: int, search: KnnSearch, config: PartitionConfig
) -> SpatialPartitioner:
    """Compute cell boundaries from a bounded sample. They affect only load balancing."""
    cores = points.sparkSession.sparkContext.defaultParallelism
    points_per_cell = min(
        max(n_points / (4 * cores), config.smallest_cell), config.usual_cell
    )
    sample_size = int(
        min(n_points / points_per_cell + 1, config.max_cells) * _SAMPLES_PER_CELL
    )
    sample = points.select(*search.axes).sample(
        min(1.0, sample_size / n_points), seed=0
    )
    coordinates = search.matrix(sample.limit(2 * sample_size).toArrow())
    return SpatialPartitioner(
        coordinates, _SAMPLES_PER_CELL, min_points=search.k, complete=False
    )


def _assign_cells(df: DataFrame, route: Callable) -> DataFrame:
    return checkpoint(df.mapInArrow(route, _append_field(df.schema, "cell", BIGINT)))


def _split_into_blocks(
    queries: DataFrame, points: DataFrame, config: PartitionConfig, every_point: bool
) -> tuple[DataFrame, DataFrame]:
    """Salt oversized cells into query and point buckets, with one block per pair of buckets.

    Any k points give a valid radius, so the first pass needs only one point bucket per cell.
    The target size of a query bucket is at least that of the point bucket replicated for it.
    """
    n_points = col("n_points")
    n_queries = col("n_queries")
    n_point_buckets = ceil(n_points / config.points_per_task)
    queries_per_bucket = greatest(
        n_points / n_point_buckets, lit(config.queries_per_task)
    )
    bucket_counts = (
        count_by(points, "cell")
        .toDF("cell", "n_points")
        .join(count_by(queries, "cell").toDF("cell", "n_queries"), "cell")
        .select("cell", n_point_buckets, ceil(n_queries / queries_per_bucket))
        .toDF(*_BLOCK_KEYS)
    )
    # Blocks are small but compute-heavy, so Spark must not coalesce their partitions.
    cores = points.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(cores, points.rdd.getNumPartitions(), queries.rdd.getNumPartitions())

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(broadcast(bucket_counts), "cell")
            .withColumn(salt_col, pmod(xxhash64(*df.columns), col(salt_col)))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            .filter(lit(every_point) | (col("point_part") == 0))
            .repartition(n_tasks, *_BLOCK_KEYS)
        )

    return salt_and_replicate(queries, "query_part", "point_part"), salt_and_replicate(
        points, "point_part", "query_part"
    )


def _apply_per_block(
    func: Callable[[pa.Table, pa.Table], pa.Table],
    queries: DataFrame,
    points: DataFrame,
    schema: StructType,
) -> DataFrame:
    def process_block(block_queries: pa.Table, block_points: pa.Table) -> pa.Table:
        return func(
            block_queries.drop_columns(_BLOCK_KEYS),
            block_points.drop_columns(_BLOCK_KEYS),
        )

    return (
        queries.groupBy(_BLOCK_KEYS)
        .cogroup(points.groupBy(_BLOCK_KEYS))
        .applyInArrow(process_block, schema)
    )
