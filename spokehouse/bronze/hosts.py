"""Source connectors that read CSV files from a base URL or an archive table.

Both hosts split files into *parts* of bounded size so that large files can be processed in
parallel. Each part is a row with the following columns, plus those that identify its file:

- ``part_no``: the zero-based index within the file. An empty file still has a part 0.
- ``is_last``: whether this is the file's last part.
- ``header``: the file's first non-empty line, or null if there is none.
- ``records``: the part's non-empty lines, as an array.
- ``source_bytes``: the bytes attributed to this part. A file's parts sum to its total size.
"""

from dataclasses import dataclass
from functools import partial
from typing import Protocol
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.functions.csv_text import drop_byte_order_mark, split_lines
from spokehouse.functions.numbers import total
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.sizing import estimate_size_bytes, estimate_tasks_for_bytes
from spokehouse.sources import storage, task_io
from spokehouse.sources.tables import materialize

# A task loads one part at a time, but holds several copies in memory while splitting lines.
PART_BYTES = 8 << 20

_PROBE_SCHEMA = (
    "rel_url string, header string, body_start bigint, size bigint, is_seekable boolean"
)
_FETCH_SCHEMA = "part_no int, is_last boolean, content binary"


class Host(Protocol):
    """Interface for sources that serve CSV files by relative URL."""

    def find(self, urls: DataFrame) -> DataFrame:
        """Return one row per available ``rel_url``. May also include files not listed in ``urls``."""

    def fetch(self, available_files: DataFrame, requests: DataFrame) -> DataFrame:
        """Join each request to the parts of its ``rel_url``. ``available_files`` comes from ``find``."""

    def outline(self, available_files: DataFrame) -> DataFrame:
        """Return ``header`` and ``record_count`` per available ``rel_url`` without shuffling records."""


@dataclass(frozen=True)
class RemoteHost:
    """Host backed by an unauthenticated HTTP(S) URL, an object store URI or a shared folder."""

    base_url: str
    part_bytes: int = PART_BYTES

    def find(self, urls: DataFrame) -> DataFrame:
        """Probe each distinct URL once and materialize the results for the rest of the run."""
        spark = urls.sparkSession
        schema = StructType.fromDDL(_PROBE_SCHEMA)
        base_url = self._base_uri(spark)
        arrow_schema = to_arrow_schema(schema)
        probe = partial(task_io.probe_batches, base_url=base_url, schema=arrow_schema)
        distinct_urls = urls.select("rel_url").distinct()
        repartitioned_df = distinct_urls.repartition(
            spark.sparkContext.defaultParallelism
        )
        return materialize(repartitioned_df.mapInArrow(probe, schema), "sources")

    def fetch(self, available_files: DataFrame, requests: DataFrame) -> DataFrame:
        """Download files in parallel, using byte-range reads for large files where supported."""
        body_bytes = when(
            col("is_seekable"), col("size") - col("body_start")
        ).otherwise(0)
        part_requests = (
            lookup_join(requests, available_files, ["rel_url"], "inner")
            .withColumn(
                "first_part", _explode_part_numbers(body_bytes, self.part_bytes)
            )
            .repartition(
                estimate_tasks_for_bytes(
                    available_files.sparkSession,
                    available_files.agg(total("size")).first()[0],
                )
            )
        )
        base_url = self._base_uri(available_files.sparkSession)
        fetch = partial(
            task_io.fetch_batches, base_url=base_url, part_bytes=self.part_bytes
        )
        schema = StructType([*part_requests.schema, *StructType.fromDDL(_FETCH_SCHEMA)])
        records = split_lines(col("content").cast("string")).alias("records")
        parts = part_requests.mapInArrow(fetch, schema)
        header_bytes = when(col("part_no") == 0, col("body_start")).otherwise(0)
        source_bytes = (header_bytes + length("content")).alias("source_bytes")
        return parts.select(
            *requests.columns, "part_no", "is_last", "header", records, source_bytes
        )

    def outline(self, available_files: DataFrame) -> DataFrame:
        """Return each file's header and record count, counting in the tasks that download its parts."""
        parts_by_file = self.fetch(
            available_files, available_files.select("rel_url")
        ).groupBy("rel_url", "header")
        return parts_by_file.agg(F.sum(size("records")).alias("record_count"))

    def _base_uri(self, spark: SparkSession) -> str:
        if task_io.is_http(self.base_url):
            return self.base_url
        folder = (
            unquote(self.base_url) if urlsplit(self.base_url).scheme else self.base_url
        )
        if not storage.exists(spark, folder):
            raise FileNotFoundError(f"there is no source folder at {self.base_url}")
        return storage.to_uri(spark, folder)


@dataclass(frozen=True)
class ArchiveHost:
    """Host backed by a table with a unique ``rel_url`` and the full ``body`` of each file."""

    archive: DataFrame
    part_records: int = 100_000

    def find(self, urls: DataFrame) -> DataFrame:
        """Return the full archive table, which needs no listing or probing."""
        return self.archive

    def fetch(self, available_files: DataFrame, requests: DataFrame) -> DataFrame:
        """Split file bodies into parts and repartition them evenly across the cluster.

        Requests are hash-bucketed, so a frequently requested file is replicated at most once per
        task before the shuffle and only expanded to one copy per request afterwards.
        """
        num_partitions = estimate_tasks_for_bytes(
            available_files.sparkSession, estimate_size_bytes(available_files)
        )
        request = struct(*requests.columns)
        request_buckets = requests.groupBy(
            "rel_url", pmod(F.hash(request), lit(num_partitions))
        )
        part_size = self.part_records
        part_no = col("part_no")
        record_count = size("lines") - 1
        body_bytes = when(part_no == 0, octet_length("body")).otherwise(0)
        parts = (
            available_files.join(
                request_buckets.agg(collect_list(request).alias("lane")), "rel_url"
            )
            .withColumn("lines", split_lines(drop_byte_order_mark(col("body"))))
            .withColumn("part_no", _explode_part_numbers(record_count, part_size))
            .select(
                "lane",
                part_no,
                ((part_no + 1) * part_size >= record_count).alias("is_last"),
                get("lines", 0).alias("header"),
                F.slice("lines", part_no * part_size + 2, part_size).alias("records"),
                body_bytes.cast("bigint").alias("source_bytes"),
            )
        )
        return parts.repartition(num_partitions).select(
            inline("lane"), *parts.columns[1:]
        )

    def outline(self, available_files: DataFrame) -> DataFrame:
        """Return each file's header and record count, counting in the task that reads its body."""
        lines_df = available_files.withColumn(
            "lines", split_lines(drop_byte_order_mark(col("body")))
        )
        record_count = greatest(size("lines") - 1, lit(0)).alias("record_count")
        return lines_df.select("rel_url", get("lines", 0).alias("header"), record_count)


def _explode_part_numbers(total_size: Column, part_size: int) -> Column:
    last_part_no = greatest(ceil(total_size / part_size) - 1, lit(0)).cast("int")
    return explode(sequence(lit(0), last_part_no))
