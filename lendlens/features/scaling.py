"""Centring and scaling feature vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

FEATURES_COL = "features"
SCALED_COL = "scaled"
UNCENTRED_COL = "uncentred"


def as_vectors(df: DataFrame) -> DataFrame:
    """Convert the ``features`` array to a dense Spark ML vector."""
    return df.withColumn(FEATURES_COL, array_to_vector(col(FEATURES_COL)))


def as_sparse_vectors(df: DataFrame, num_features: int) -> DataFrame:
    """Convert ``features`` to a sparse vector. Every array must have length ``num_features``."""
    passthrough_schema = df.drop(FEATURES_COL).schema
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def to_sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dense = batch[FEATURES_COL].flatten().to_numpy().reshape(-1, num_features)
            nonzero = dense != 0
            offsets = np.append(0, nonzero.sum(axis=1).cumsum()).astype(np.int32)
            indices = np.broadcast_to(
                np.arange(num_features, dtype=np.int32), dense.shape
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, arr[nonzero])
                for arr in (indices, dense)
            ]
            type_tags = np.zeros(len(dense), np.int8)
            sizes = np.full(len(dense), num_features, np.int32)
            vectors = pa.StructArray.from_arrays(
                [type_tags, sizes, *list_arrays], vector_type.names
            )
            yield batch.drop_columns(FEATURES_COL).append_column(
                FEATURES_COL, vectors.cast(vector_type)
            )

    return df.mapInArrow(
        to_sparse,
        StructType([*passthrough_schema, StructField(FEATURES_COL, VectorUDT())]),
    )


def fit_scaler(vectors: DataFrame) -> StandardScalerModel:
    """Fit each feature's mean and sample standard deviation. Constant features scale to 0."""
    scaler = StandardScaler(
        inputCol=FEATURES_COL, outputCol=SCALED_COL, withMean=True, withStd=True
    )
    return scaler.fit(vectors)


def without_centring(scaler: StandardScalerModel) -> StandardScalerModel:
    """Copy the scaler with centring disabled to preserve sparsity. It writes to ``uncentred``."""
    return scaler.copy({scaler.withMean: False, scaler.outputCol: UNCENTRED_COL})


def standardize(df: DataFrame) -> DataFrame:
    """Replace the ``features`` array with z-scores, using a scaler fitted on the same DataFrame."""
    if df.isEmpty():
        return df
    vectors = as_vectors(df)
    scaled = fit_scaler(vectors).transform(vectors)
    return scaled.withColumn(FEATURES_COL, vector_to_array(col(SCALED_COL))).drop(
        SCALED_COL
    )
