"""The ingestion manifest: JSON entries that each map a source file to its bronze target."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.operators.frames import union_by_name
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.json_arrays import page_batches
from spokehouse.sources.storage import unique_name
from spokehouse.sources.tables import materialize

ENTRY_FIELDS = ("p_rel_url", "p_sink_folder", "p_file_name")

_ENTRY_SCHEMA = ", ".join(f"{name} string" for name in ENTRY_FIELDS)
_ROW_SCHEMA = f"page string, place bigint, {_ENTRY_SCHEMA}"
_JSONL_SUFFIX = ".jsonl"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class ManifestError(ValueError):
    """The manifest is not a valid JSON array or JSON Lines file of records."""


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest entries, with their 1-based position as ``entry_no``.

    ``path`` is a file of any size, or a directory of files ordered by name. A ``.jsonl`` file has
    one record per line and is split across tasks. Any other file is parsed incrementally as a JSON
    array by a single task. Entries are materialized once, so edits to the manifest do not affect
    a run in progress.

    Raises:
        ManifestError: If a file contains anything but valid records, such as a trailing comma.
    """
    files = spark.read.load(path, "binaryFile").select(
        col("_metadata.file_path").alias("page")
    )
    schema = StructType.fromDDL(_ROW_SCHEMA)
    parse = partial(page_batches, fields=ENTRY_FIELDS, schema=to_arrow_schema(schema))
    is_jsonl = col("page").endswith(_JSONL_SUFFIX)
    array_rows = (
        files.where(~is_jsonl).mapInArrow(parse, schema).withColumn("split", lit(0))
    )
    parsed = materialize(
        union_by_name([array_rows, _read_jsonl_entries(spark, path)]), "manifest"
    )

    # A marker is either the sentinel row of a valid array or a malformed line in a JSON Lines file.
    markers = parsed.where(isnull("place") | col("is_broken")).groupBy("page").count()
    first_invalid = F.min(when(isnotnull("count") == is_jsonl, col("page")))
    file_count, bad_file = (
        files.join(markers, "page", "left").agg(count("*"), first_invalid).first()
    )
    if bad_file or not file_count:
        kind = (
            "JSON Lines file"
            if (bad_file or path).endswith(_JSONL_SUFFIX)
            else "JSON array"
        )
        raise ManifestError(f"{bad_file or path} is not a {kind} of records")

    entries = parsed.where(isnotnull("place"))
    split_keys = ["page", "split"]
    stats = entries.groupBy(*split_keys).agg(
        count("*").alias("count"), F.max("place").alias("last")
    )
    offset = F.sum("count").over(Window.orderBy(*split_keys)) - col("last")
    offsets = materialize(stats.select(*split_keys, offset.alias("shift")), "pages")
    joined = lookup_join(entries, offsets, split_keys, "inner")
    return joined.select((col("place") + col("shift")).alias("entry_no"), *ENTRY_FIELDS)


def _read_jsonl_entries(spark: SparkSession, path: str) -> DataFrame:
    """Parse each non-blank line of the JSON Lines files. ``place`` is consecutive per ``split``."""
    lines = spark.read.text(path, pathGlobFilter=f"*{_JSONL_SUFFIX}")
    # Spark ignores content after a JSON value, so append a sentinel record and check it comes next.
    sentinel = unique_name("end")
    field = ENTRY_FIELDS[0]
    wrapped = concat(lit("["), "value", lit(f',{{"{field}":"{sentinel}"}}]'))
    parsed = lines.where(col("value").rlike(r"[^ \t]")).select(
        col("_metadata.file_path").alias("page"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        from_json(
            wrapped, f"array<struct<{_ENTRY_SCHEMA}>>", _STRICT_JSON_OPTIONS
        ).alias("records"),
    )
    entry = get("records", 0)
    next_record = get("records", 1)
    is_malformed = isnull(entry) | ~next_record[field].eqNullSafe(sentinel)
    fields = (entry[name].alias(name) for name in ENTRY_FIELDS)
    return parsed.select(
        "page", "split", "place", is_malformed.alias("is_broken"), *fields
    )
