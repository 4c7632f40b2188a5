"""Shared helpers for processing Arrow batches in Python tasks and joining the results back."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.llm.arrays import lengths_to_offsets, iter_chunk_bounds
from spokehouse.operators.joins import lookup_join

Batches = Iterator[pa.RecordBatch]
Step = Callable[[pa.Array], Sequence[Sequence]]

_SLICE_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MOST_BROADCAST_ROWS = 1_000_000
_MAX_REPEAT_CHUNK_SIZE = 10_000


def column(name: str) -> Column:
    """Reference a top-level column by name, escaping any dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def parse_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema for a task's output batches."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model to the executors, including its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few MB, unless the session already has a limit configured.

    The JVM and the Python worker each hold off-heap buffers several times the size of a batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def map_values(
    df: DataFrame,
    value: Column,
    keep: Sequence[str],
    result_ddl: str,
    step_factory: Callable[[], Step],
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Compute new columns from a string or binary column, without a shuffle.

    Args:
        df: Input DataFrame.
        value: Column passed to the step function. Must not contain nulls.
        keep: Passthrough columns. A new column replaces one with the same name.
        result_ddl: DDL schema of the new columns.
        step_factory: Called once per task to create the step function, which takes an array of
            values and returns one array or list per new column.
        slice_bytes: Maximum input bytes per step call, which bounds memory use regardless of
            Spark's batch size. A larger value is passed untruncated in its own slice.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = exclude_column_names(keep, result_schema.names)
    input_df = df.select(*alias_by_position(passthrough_cols), value.alias("value"))
    schema = StructType([*input_df.schema[:-1], *result_schema])
    arrow_types = to_arrow_schema(result_schema).types

    def process_partition(batches: Batches) -> Batches:
        step = step_factory()
        for batch in slice_batches(batches, "value", slice_bytes):
            *passthrough_arrays, values = batch.columns
            results = [
                pa.array(result, dtype)
                for result, dtype in zip(step(values), arrow_types)
            ]
            yield pa.record_batch([*passthrough_arrays, *results], schema.names)

    return input_df.mapInArrow(process_partition, schema).toDF(
        *passthrough_cols, *result_schema.names
    )


def exclude_column_names(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    """Return the names not in ``excluded``, comparing case-insensitively as Spark does."""
    return [name for name in names if name.lower() not in map(str.lower, excluded)]


def alias_by_position(names: Sequence[str]) -> list[Column]:
    """Alias columns as ``_0``, ``_1``, ... to avoid collisions with a task's own columns."""
    return [column(name).alias(f"_{position}") for position, name in enumerate(names)]


def slice_batches(batches: Batches, name: str, size: int) -> Batches:
    """Split batches into slices with at most ``size`` bytes in column ``name``, or a single row."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch.column(name)).to_numpy())
        for start, end in iter_chunk_bounds(offsets, size):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def map_groups(
    df: DataFrame,
    key: str,
    returns: str,
    func: Callable[[pa.Table], Iterator[Sequence]],
) -> DataFrame:
    """Group by the integer ``key`` and apply ``func``, which yields column lists, to each group.

    The caller must bound the group size. Unlike ``applyInArrow``, this sends many small groups to
    Python in one batch and lets ``func`` stream a large result.
    """
    schema = parse_arrow_schema(returns)

    def process_partition(batches: Batches) -> Batches:
        for group in _iter_groups(batches, key):
            for columns in func(group):
                if len(columns[0]):
                    yield pa.record_batch(list(columns), schema=schema)

    return (
        repartition_by_key(df, key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, returns)
    )


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` with a fixed count so AQE won't coalesce compute-heavy partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, key)


def repeat_rows(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row ``count`` times (must be at least 1), exploding in chunks of bounded size."""
    chunk_starts = sequence(lit(0).cast("long"), count - 1, lit(_MAX_REPEAT_CHUNK_SIZE))
    chunk = sequence(
        lit(1).cast("long"), least(count - col("_start"), lit(_MAX_REPEAT_CHUNK_SIZE))
    )
    repeated_df = df.withColumn("_start", explode(chunk_starts)).withColumn(
        "_copy", explode(chunk)
    )
    return repeated_df.drop("_start", "_copy")


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the broadcast limit.

    This triggers a count and expects a materialized DataFrame with a few numeric columns. Above
    the limit, the DataFrame is returned unchanged and the join shuffles.
    """
    return broadcast(narrow_df) if _is_within_broadcast_limit(narrow_df) else narrow_df


def join_materialized(df: DataFrame, narrow_df: DataFrame, key: str) -> DataFrame:
    """Inner-join a skewed DataFrame to a materialized one.

    Broadcasts ``narrow_df`` if it is small enough, and otherwise handles hot keys separately.
    """
    if _is_within_broadcast_limit(narrow_df):
        return df.join(broadcast(narrow_df), key)
    return lookup_join(df, narrow_df, [key], "inner")


def _is_within_broadcast_limit(df: DataFrame) -> bool:
    return df.count() <= _MOST_BROADCAST_ROWS


class _PickleByValue:
    """A cloudpickle wrapper that deserializes to the wrapped value.

    A plain broadcast would pickle the value's class by reference only.
    """

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _iter_groups(batches: Batches, key: str) -> Iterator[pa.Table]:
    buffer, current_key = [], None
    for batch in filter(len, batches):
        keys = batch.column(key).to_numpy()
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(bounds, bounds[1:]):
            if buffer and keys[start] != current_key:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = keys[start]
    if buffer:
        yield pa.Table.from_batches(buffer)
