"""Embedding preprocessing and math helpers shared by the two vector operators."""

import math

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from spokehouse.llm.tasks import column

_MAX_VALUES_PER_BATCH = 1 << 20


def deduplicate_vectors(
    df: DataFrame, id_col: str, vector_col: str, label: Column
) -> DataFrame:
    """Return one row of ``vec_id``, ``vector`` and ``space`` per non-null ID.

    Vectors are comparable if they share a ``space``, a hash of the label and dimension. ``vector``
    and ``space`` are null if the label is null, or if the vector is null, all zeros, or contains a
    null or non-finite component. For duplicate IDs, the lexicographically smallest valid vector is
    kept.
    """
    vector = column(vector_col)
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0) & label.isNotNull()
    vector_struct = struct(
        vector.alias("vector"), xxhash64(label, size(vector)).alias("space")
    )
    vectors_df = df.select(
        column(id_col).cast("long").alias("vec_id"),
        when(is_valid, vector_struct).alias("usable"),
    ).filter(col("vec_id").isNotNull())
    return (
        vectors_df.groupBy("vec_id")
        .agg(F.min("usable").alias("usable"))
        .select("vec_id", "usable.*")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute ``left[left_idx[i]] . right[right_idx[i]]`` for each ``i``, summing sequentially.

    In matrix routines, the summation order depends on a vector's position in its block. A fixed
    order ensures that identical vectors tie exactly and results are independent of block layout.
    """
    products = np.empty(len(left_idx))
    batch_size = max(_MAX_VALUES_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.cumsum(
            left[left_idx[batch]] * right[right_idx[batch]], axis=1
        )[:, -1]
    return products
