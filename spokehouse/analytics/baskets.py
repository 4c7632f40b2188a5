"""Market basket analysis. A basket is the set of distinct items with the same order number."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    lit,
    size,
    sort_array,
)

from spokehouse.functions.numbers import safe_divide
from spokehouse.operators.frames import filter_not_null
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.pairs import find_frequent_pairs
from spokehouse.operators.sizing import estimate_size_bytes, estimate_tasks_for_bytes
from spokehouse.sources.tables import materialize


def basket_pairs(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_baskets`` baskets.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    order_lines = filter_not_null(sales, "order_number", "product_key").select(
        col("order_number").alias("basket"), col("product_key").alias("item")
    )
    basket_items = materialize(order_lines.distinct(), "baskets")
    support = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items, min_baskets).toDF(
        "product_a", "product_b", "baskets_both"
    )
    for key, count_col in (("product_a", "baskets_a"), ("product_b", "baskets_b")):
        item_keys = basket_items.select(col("item").alias(key))
        pairs = lookup_join(
            pairs, support.toDF(key, count_col), [key], "inner", keys_from=item_keys
        )

    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    lift = safe_divide(
        col("baskets_both").cast("double") * basket_count, lift_denominator
    )
    return pairs.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def frequent_subcategory_sets(
    sales: DataFrame,
    products: DataFrame,
    min_baskets: int = 10,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return subcategory itemsets of any size that meet both ``min_baskets`` and ``min_support``.

    The itemsets are bundle candidates. FP-growth mines them without enumerating basket subsets.
    """
    subcategory_key = "product_subcategory_key"
    order_lines = filter_not_null(sales, "order_number").select(
        "order_number", "product_key"
    )
    subcategories = filter_not_null(products, subcategory_key).select(
        "product_key", subcategory_key
    )
    baskets = (
        lookup_join(order_lines, subcategories, ["product_key"], "inner")
        .groupBy("order_number")
        .agg(collect_set(subcategory_key).alias("items"))
    )
    baskets = materialize(baskets.select("items"), "baskets")
    basket_count = baskets.count()
    min_count = max(min_baskets, math.ceil(basket_count * min_support))
    # FPGrowth converts support back to a count; subtract 0.5 to allow for floating-point error.
    support_threshold = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    repartitioned_df = baskets.repartition(
        estimate_tasks_for_bytes(sales.sparkSession, estimate_size_bytes(baskets))
    )
    itemsets = FPGrowth(minSupport=support_threshold).fit(repartitioned_df).freqItemsets
    return itemsets.filter(col("freq") >= min_count).select(
        array_join(sort_array("items").cast("array<string>"), ",").alias(
            "subcategory_keys"
        ),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        safe_divide("freq", lit(basket_count)).alias("support"),
    )
