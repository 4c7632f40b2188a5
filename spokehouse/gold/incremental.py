"""An append-only fact table with stable IDs, loaded in batches."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.gold import star
from spokehouse.operators.comparison import has_same_rows
from spokehouse.sources import storage, tables

_STORED_SCHEMA = f"{star.FACT_SCHEMA}, load_date date"


class Batch(NamedTuple):
    """The path and load dates of a committed batch."""

    path: str
    load_dates: set[date]


@dataclass(frozen=True)
class IncrementalFact:
    """A Parquet table with one directory per batch. Concurrent writers are not supported.

    Each batch records the load dates it actually contains. This metadata and the success marker
    are stored alongside the data, so an interrupted write cannot leave them inconsistent.
    """

    spark: SparkSession
    root: str

    def finished_batches(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        markers = storage.glob_relative_paths(
            self.spark, self.root, f"batch=*/{tables.SUCCESS_MARKER}"
        )
        paths = (
            storage.join(self.root, marker.partition("/")[0]) for marker in markers
        )
        dates_by_path = {
            path: tables.read_table_origin(self.spark, path)["load_dates"]
            for path in paths
        }
        return [
            Batch(path, set(map(date.fromisoformat, dates)))
            for path, dates in dates_by_path.items()
        ]

    def append(self, sales: DataFrame, returns: DataFrame) -> bool:
        """Append rows not already in the table as a new batch, and return whether there were any.

        Pass all rows for a ``load_date`` in the same call. Rows for dates not yet loaded are new.
        The rest are compared with the existing batches for their dates and only the additional
        rows are appended, so overlapping inputs are never stored twice.

        New IDs continue from the existing ones, so a late-arriving row gets a high ID regardless
        of its date. Only new rows are sorted; existing rows are just counted from Parquet footers.
        """
        new_df = star.transactions(sales, returns, ["load_date"])
        load_date = col("load_date")
        batches, load_dates = self.finished_batches(), _collect_load_dates(new_df)
        if overlapping := [batch for batch in batches if batch.load_dates & load_dates]:
            is_loaded = load_date.isin(
                load_dates & set().union(*(b.load_dates for b in overlapping))
            )
            replayed_df = star.with_typed_dates(new_df.filter(is_loaded))
            existing_df = (
                self._read(overlapping).filter(is_loaded).select(replayed_df.columns)
            )
            new_df = star.with_typed_dates(new_df.filter(~is_loaded))
            if not has_same_rows(replayed_df, existing_df):
                new_df = new_df.union(
                    tables.materialize(replayed_df.exceptAll(existing_df), "surplus")
                )
            load_dates = _collect_load_dates(new_df)
        if not load_dates:
            return False

        batch_df = star.with_fact_ids(new_df, first_id=self._read(batches).count() + 1)
        path = storage.join(self.root, f"batch={len(batches) + 1:06d}")
        return tables.write_table(
            batch_df, path, origin={"load_dates": sorted(map(str, load_dates))}
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self.finished_batches()).drop("load_date")

    def _read(self, batches: list[Batch]) -> DataFrame:
        return self.spark.read.schema(_STORED_SCHEMA).parquet(
            *(batch.path for batch in batches)
        )


def _collect_load_dates(df: DataFrame) -> set[date]:
    """Collect the distinct load dates. The result is bounded by the number of days, not rows."""
    load_dates = {
        load_date for (load_date,) in df.select("load_date").distinct().collect()
    }
    if None in load_dates:
        raise ValueError(
            "every row needs a load_date, which decides whether it is stored already"
        )
    return load_dates
