"""Frequent item pair mining without enumerating every pair.

A basket of n items yields about n^2/2 pairs, so a few very large baskets can dominate the cost.
Prefix filtering avoids this (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning", 2006). Each item's ``min_baskets - 1`` largest baskets form its suffix and are excluded
from pair generation; the rest form its prefix. A pair that shares ``min_baskets`` baskets is still
generated from the smallest of them, which must be in both prefixes. Only candidate pairs that can
still reach the threshold are materialized and verified against the suffixes, so counts stay exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from spokehouse.operators.frames import union_by_name, top_k_per_group
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.tables import materialize


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, large_size: int = 32
) -> DataFrame:
    """Return the frequent pairs ``item_a`` < ``item_b``, with their basket count in ``shared``.

    Args:
        basket_items: Distinct, non-null rows of ``basket`` and ``item``. Scanned several times.
        min_baskets: The minimum support, as the number of baskets a pair must share.
        large_size: Prefix filtering only applies to baskets with more items than this. It affects
            performance, not the result.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .select("item")
    )
    basket_items = lookup_join(
        basket_items, materialize(frequent_items, "common-items"), ["item"], "inner"
    )
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(
        basket_sizes.filter(col("size") > large_size), "large-baskets"
    )
    with_sizes = lookup_join(basket_items, large_baskets, ["basket"])
    large_basket_items = materialize(
        with_sizes.filter(isnotnull("size")), "large-members"
    )

    largest_baskets = top_k_per_group(
        large_basket_items, ["item"], "size", "basket", min_baskets
    )
    is_suffix = col("position") < min_baskets
    suffixes = largest_baskets.groupBy("item").agg(
        collect_list(when(is_suffix, struct("basket", "size"))).alias("held"),
        F.max(when(~is_suffix, col("size"))).alias("largest_offered"),
    )
    suffixes = materialize(suffixes, "held-baskets")
    suffix_rows = suffixes.select("item", explode("held.basket").alias("basket"))
    prefix_rows = large_basket_items.join(suffix_rows, ["basket", "item"], "left_anti")

    pair_dfs = [
        _generate_small_basket_pairs(with_sizes.filter(isnull("size"))),
        _generate_large_basket_pairs(prefix_rows, large_size),
    ]
    pair_counts = (
        union_by_name(pair_dfs)
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("shared"))
    )
    for side in ("a", "b"):
        item = col("item").alias(f"item_{side}")
        suffix = struct("*").alias(side)
        pair_counts = lookup_join(
            pair_counts,
            suffixes.select(item, suffix),
            [f"item_{side}"],
            keys_from=basket_items.select(item),
        )
    pair_counts = pair_counts.select(
        "item_a", "item_b", "shared", _get_unresolved_baskets().alias("questions")
    )
    candidates = materialize(
        pair_counts.filter(col("shared") + size("questions") >= min_baskets), "pairs"
    )

    unresolved = candidates.select("item_a", "item_b", inline("questions"))
    verified = lookup_join(
        unresolved,
        large_basket_items.select("basket", "item"),
        ["basket", "item"],
        "inner",
    )
    partial_counts = union_by_name(
        [candidates.drop("questions"), verified.withColumn("shared", lit(1))]
    )
    totals = partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("shared").alias("shared")
    )
    return totals.filter(col("shared") >= min_baskets)


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate pairs for baskets of bounded size by exploding their item arrays, without a join."""
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", posexplode("items").alias("place", "item_a"))
    remaining_items = F.slice("items", col("place") + 2, size("items"))
    return exploded.select("item_a", explode(remaining_items).alias("item_b"))


def _generate_large_basket_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs for large baskets with a self-join salted by block."""
    num_blocks = ceil(col("size") / block_size)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    item_block = pmod(xxhash64("item"), num_blocks)
    left = basket_items.select(
        "basket", col("item").alias("item_a"), all_blocks.alias("block")
    )
    right = basket_items.select(
        "basket", col("item").alias("item_b"), item_block.alias("block")
    )
    pairs = left.join(right.hint("merge"), ["basket", "block"])
    return pairs.filter(col("item_a") < col("item_b")).select("item_a", "item_b")


def _get_unresolved_baskets() -> Column:
    """Return the suffix baskets of either item of a pair that may also contain the other ``item``.

    A basket can only contain the other item if it is in that item's suffix too, or if that item has
    a prefix basket at least as large.
    """

    def build_lookup_keys(
        suffix: Column, other_suffix: Column, include_shared: bool
    ) -> Column:
        def needs_verification(entry: Column) -> Column:
            is_shared = array_contains(other_suffix.held, entry)
            return when(is_shared, include_shared).otherwise(
                entry["size"] <= other_suffix.largest_offered
            )

        return transform(
            F.filter(suffix.held, needs_verification),
            lambda entry: struct(
                entry.basket.alias("basket"), other_suffix["item"].alias("item")
            ),
        )

    a, b = col("a"), col("b")
    return coalesce(
        concat(build_lookup_keys(a, b, True), build_lookup_keys(b, a, False)), array()
    )
