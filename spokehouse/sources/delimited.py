"""Read and write tables as CSV folders using Spark's built-in CSV data source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.session import create_partitioned_writer

# The bronze CSV format: a header, commas, double quotes, backslash escapes, M/d/yyyy dates.
_CSV_OPTIONS = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "dateFormat": "M/d/yyyy",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new CSV folder with a header in each file and every value in double quotes."""
    create_partitioned_writer(df, partition_by).options(**_CSV_OPTIONS).csv(
        path, quoteAll=True, lineSep="\n"
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV folder written by ``write_delimited``. Empty strings are read as null.

    Values may contain any kind of line break, so each file is read by a single task. The writer
    produces one file per partition, which keeps those tasks small.
    """
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    return reader.csv(path, schema, multiLine=True, lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
    line_sep: str | None = None,
) -> DataFrame:
    """Read a CSV folder, or all folders that match a glob such as ``Sales *``, as one table.

    A mismatched header or malformed record fails the read instead of putting values into the wrong
    columns. Load feeds that may contain such records with ``spokehouse.silver.build``, which
    quarantines them.

    Args:
        spark: The Spark session.
        path: A folder or glob pattern.
        schema: If omitted, the schema is inferred in an extra pass with the same options.
        multi_line: Whether quoted values may contain line breaks. This makes files unsplittable,
            so disable it for very large files without multiline values.
        line_sep: The record separator. By default, it is detected from each file's first line break.
    """
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    return reader.csv(
        path, schema, inferSchema=True, multiLine=multi_line, lineSep=line_sep
    )
