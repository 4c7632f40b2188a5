"""An audit copy of every ingested record, with its source file and load date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from spokehouse.bronze.files import explode_records
from spokehouse.bronze.manifests import TARGET_KEY_COLUMNS
from spokehouse.functions.dates import date_in_file_name
from spokehouse.sources import tables

_PROVENANCE_COLUMNS = (*TARGET_KEY_COLUMNS, "rel_url", "load_date")


def write_provenance(parts: DataFrame, path: str) -> DataFrame:
    """Write each record with its folder, file name and source URL, partitioned by load date.

    The load date is parsed from the file name and is null if the name has no date. The data is
    not repartitioned before writing, so large loads stay distributed across the cluster.
    """
    dated_parts = parts.withColumn("load_date", date_in_file_name("p_file_name"))
    return tables.write_and_reload(
        explode_records(dated_parts, *_PROVENANCE_COLUMNS),
        path,
        partition_by=["load_date"],
    )


def summarize_provenance(records: DataFrame) -> DataFrame:
    """Count the stored ``records`` per ingested file, with its source URL and load date."""
    return records.groupBy(*_PROVENANCE_COLUMNS).agg(count("*").alias("records"))
