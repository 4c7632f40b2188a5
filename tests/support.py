"""Helpers for building small inputs and comparing results."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.sources import storage
from spokehouse.sources.datasets import Dataset
from spokehouse.sources.feeds import FEED_SCHEMAS

Record = Mapping[str, object] | Sequence[object]

_DEFAULTS = {"feed_folder": "Sales 2023", "load_date": date(2023, 12, 31)}


def make_arrow_table(schema: pa.Schema, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys use ``_DEFAULTS`` or null."""
    row_dicts = [
        (
            {**_DEFAULTS, **record}
            if isinstance(record, Mapping)
            else dict(zip(schema.names, record))
        )
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_dataframe(
    spark: SparkSession, schema: str, records: Iterable[Record]
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table(to_arrow_schema(struct), records), struct
    )


def feed(spark: SparkSession, dataset: Dataset | str, *records: Record) -> DataFrame:
    """Build a DataFrame with the feed schema for the given dataset or feed name."""
    return make_dataframe(
        spark, FEED_SCHEMAS[getattr(dataset, "feed", dataset)], records
    )


def write_feed_file(path: Path, feed_name: str, records: Iterable[Record]) -> None:
    with duckdb.connect() as conn:
        conn.sql(f"CREATE TABLE feed ({FEED_SCHEMAS[feed_name]})")
        schema = pa.table(conn.table("feed")).schema
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(make_arrow_table(schema, records), path)


def write_feeds(directory: Path, feeds: Mapping[str, Iterable[Record]]) -> str:
    """Write one Parquet file per feed, empty if not in ``feeds``, and return the directory."""
    for name in FEED_SCHEMAS:
        write_feed_file(directory / f"{name}.parquet", name, feeds.get(name, []))
    return str(directory)


def write_texts(directory: Path, texts: Mapping[str, str]) -> str:
    for name, text in texts.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def row_multiset(rows: DataFrame | Iterable[Sequence[object]]) -> Counter:
    """Return a multiset of row tuples, for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def file_states(directory: Path | str) -> dict[str, tuple[int, int]]:
    """Return each file's inode and modification time, for detecting rewrites."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path): (path.stat().st_ino, path.stat().st_mtime_ns) for path in files}


@contextmanager
def stopped_at_move_to(ending: str) -> Iterator[None]:
    """Inject a failure into ``storage.move`` when the target's suffix matches the regex ``ending``.

    Asserts that the block raises the resulting ``InterruptedError``.
    """
    original_move = storage.move

    def failing_move(spark: SparkSession, source: str, target: str) -> None:
        if re.search(f"{ending}$", target):
            raise InterruptedError(target)
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move", failing_move)
        yield


def partition_sizes(df: DataFrame) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def max_shuffle_partitions(df: DataFrame) -> int:
    """Return the largest partition count of any hash-partitioned shuffle in the physical plan."""
    return max(
        map(
            int,
            re.findall(r"hashpartitioning\(.*, (\d+)\), [A-Z]", get_physical_plan(df)),
        )
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of input records its Spark jobs read."""
    sc = spark.sparkContext
    job_group = storage.unique_name("counted")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan with expression IDs removed."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return re.sub(r"#\d+L?", "", explain(df._jdf.queryExecution(), "formatted"))


def run_duckdb(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each feed in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for name in FEED_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(query))


def assert_matches(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a relative tolerance."""
    assert actual.schema.names == expected.schema.names
    assert [_type_name(dtype) for dtype in actual.schema.types] == [
        _type_name(dtype) for dtype in expected.schema.types
    ]
    approx_rows = [
        tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in _sorted_rows(expected)
    ]
    assert _sorted_rows(actual) == approx_rows


def _type_name(dtype: pa.DataType) -> str:
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = (tuple(row.values()) for row in table.to_pylist())
    return sorted(
        rows,
        key=lambda row: [repr(cell) for cell in row if not isinstance(cell, float)],
    )
