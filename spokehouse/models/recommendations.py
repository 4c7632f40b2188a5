"""Popularity-based recommendations of products a customer has not purchased yet.

Customers mostly buy popular products, but each has an affinity for one subcategory. A product's
score is its number of buyers, boosted if it is in the customer's preferred subcategory.

To avoid a cross join with the catalogue, products are ranked by popularity per subcategory and
overall; the ``chart`` column identifies the ranking. If a customer has purchased n products in a
ranking, its top k unpurchased products are among the first n + k. Taking that many candidates from
the overall and preferred rankings therefore gives the customer's exact top k.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from spokehouse.gold.measures import filter_valid_customer_lines
from spokehouse.operators.frames import union_by_name, top_k_per_group
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.numbering import number_rows
from spokehouse.operators.sizing import estimate_size_bytes, estimate_tasks_for_bytes
from spokehouse.sources.tables import materialize

_OVERALL = "overall"
# Affinity is smoothed as if the customer had also bought this many products in the average mix.
_PRIOR_PRODUCTS = 5
_SLOTS_PER_ROW = 1000


def product_recommendations(
    sales: DataFrame, products: DataFrame, cutoff: date, k: int = 10
) -> DataFrame:
    """Return up to ``k`` top-scoring unpurchased products per customer, ranked by ``position``.

    Only order lines for known products dated before the cutoff are used, and only products in
    those lines are recommended.
    """
    history = filter_valid_customer_lines(sales).filter(col("order_date") < cutoff)
    ranking_key = coalesce(
        col("product_subcategory_key").cast("string"), lit("unsorted")
    )
    purchases = lookup_join(
        history.select("customer_key", "product_key").distinct(),
        products.select("product_key", ranking_key.alias("chart")),
        ["product_key"],
        "inner",
        keys_from=sales,
    )
    purchases = materialize(purchases, "owned")
    rankings = _build_popularity_rankings(purchases)
    num_partitions = estimate_tasks_for_bytes(
        purchases.sparkSession, estimate_size_bytes(purchases) * k
    )
    slots = _explode_candidate_slots(
        materialize(_build_candidate_ranges(purchases, rankings, k), "reading-lists"),
        num_partitions,
    )
    candidates = lookup_join(slots, rankings.drop("chart"), ["slot"], "inner")
    scored = (
        union_by_name([candidates, purchases.withColumn("is_owned", lit(True))])
        .groupBy("customer_key", "product_key")
        .agg(
            F.max(col("buyers") * col("boost")).alias("score"),
            count("is_owned").alias("had"),
        )
        .filter(col("had") == 0)
    )
    top_products = top_k_per_group(scored, ["customer_key"], "score", "product_key", k)
    return top_products.select("customer_key", "position", "product_key")


def _add_overall_ranking(df: DataFrame) -> DataFrame:
    return df.withColumn("chart", explode(array("chart", lit(_OVERALL))))


def _build_popularity_rankings(purchases: DataFrame) -> DataFrame:
    """Rank products by ``buyers``, numbering ``slot`` consecutively across all rankings."""
    popularity = _add_overall_ranking(
        purchases.groupBy("product_key", "chart").agg(count("*").alias("buyers"))
    )
    ranked = number_rows(popularity, ["chart", desc("buyers"), "product_key"], "slot")
    return materialize(ranked, "charts")


def _build_candidate_ranges(
    purchases: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return each customer's slot range and ``boost`` in the overall and preferred rankings."""
    ranking_stats = rankings.groupBy("chart").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("end_slot"),
        F.sum("buyers").alias("purchases"),
    )
    baseline_share = col("purchases") / F.max("purchases").over(Window.partitionBy())
    customer_total = F.max("count").over(Window.partitionBy("customer_key"))
    affinity = (col("count") - customer_total * col("usual_share")) / (
        customer_total + _PRIOR_PRODUCTS
    )
    ranking_stats = materialize(
        ranking_stats.withColumn("usual_share", baseline_share), "extents"
    )
    purchase_counts = (
        _add_overall_ranking(purchases).groupBy("customer_key", "chart").count()
    )
    affinities = lookup_join(
        purchase_counts, ranking_stats, ["chart"], "inner", keys_from=rankings
    ).withColumns({"leaning": affinity, "is_overall": col("chart") == _OVERALL})
    top_rankings = top_k_per_group(
        affinities, ["customer_key", "is_overall"], "leaning", "chart", 1
    )
    return top_rankings.select(
        "customer_key",
        "first_slot",
        least("end_slot", col("first_slot") + col("count") + k - 1).alias("last_slot"),
        (1 + greatest("leaning", lit(0.0)) / col("usual_share")).alias("boost"),
    )


def _explode_candidate_slots(ranges: DataFrame, num_partitions: int) -> DataFrame:
    """Explode ranges to one row per slot, first chunking and repartitioning them to avoid skew."""
    chunk_starts = explode(sequence("first_slot", "last_slot", lit(_SLOTS_PER_ROW)))
    chunk_slots = sequence(
        "start", least(col("start") + _SLOTS_PER_ROW - 1, "last_slot")
    )
    chunks = ranges.withColumn("start", chunk_starts).repartition(
        num_partitions, "customer_key", "start"
    )
    return chunks.select("customer_key", "boost", explode(chunk_slots).alias("slot"))
