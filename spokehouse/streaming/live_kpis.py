"""Streaming aggregation of daily purchases, returns and revenue per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokehouse.gold import measures
from spokehouse.gold.star import transactions
from spokehouse.operators.date_columns import type_dates
from spokehouse.operators.frames import union_by_name
from spokehouse.sources.datasets import RETURNS, SALES
from spokehouse.sources.snapshots import SnapshotTable
from spokehouse.streaming.arrivals import CATCH_UP_TRIGGER, TriggerConfig

_DAY = "transaction_date"
_TERRITORY = "sales_territory_key"


def start_live_kpis(
    spark: SparkSession,
    sales_folder: str,
    returns_folder: str,
    products: DataFrame,
    territories: DataFrame,
    table_root: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Start a stream that merges each micro-batch of sales and returns into the KPI table.

    Late-arriving rows update the totals for their transaction date. The KPIs are additive, so the
    only state is the table itself, with one row per day and country. Snapshots are versioned by
    batch ID, which makes replays idempotent. Only the last two snapshots are retained.
    """
    kpi_table = SnapshotTable(spark, table_root)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        subtotals_df = type_dates(
            measures.aggregate_fact_subtotals(batch_df, products, [_DAY, _TERRITORY]),
            _DAY,
        )
        dfs = [measures.with_country(subtotals_df, territories, _TERRITORY)]
        if batch_id > 0:
            dfs.append(kpi_table.read(batch_id - 1))
        agg_exprs = measures.sum_measures(
            *measures.ROW_COUNT_COLUMNS,
            *measures.UNIT_COLUMNS,
            *measures.REVENUE_COLUMNS
        )
        kpi_table.commit(
            union_by_name(dfs).groupBy(_DAY, "country").agg(*agg_exprs), batch_id
        )
        kpi_table.expire(keep=[batch_id - 1])

    transactions_df = transactions(
        pace.read(spark, sales_folder, SALES.feed),
        pace.read(spark, returns_folder, RETURNS.feed),
    )
    return pace.start(transactions_df.writeStream.foreachBatch(merge_batch), table_root)


def read_live_kpis(spark: SparkSession, table_root: str) -> DataFrame:
    """Return the KPIs as of the last committed micro-batch."""
    return SnapshotTable(spark, table_root).read()
