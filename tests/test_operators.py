"""Check generic operators against brute-force results, and their partition balance under skew."""

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from spokehouse.operators import joins, pairs
from spokehouse.operators.batches import build_batch_filters
from spokehouse.operators.comparison import reconcile, has_same_rows
from spokehouse.operators.components import connected_components
from spokehouse.operators.date_columns import keep_dated, type_dates
from spokehouse.operators.joins import as_of_join, lookup_join
from spokehouse.operators.numbering import number_rows
from spokehouse.operators.quantiles import exact_percentiles
from spokehouse.operators.versions import upsert_versions
from spokehouse.session import session_settings
from spokehouse.sources.tables import materialize
from tests.awkward_feeds import INVALID_DATES, VALID_DATES
from tests.support import (
    row_multiset,
    make_dataframe,
    partition_sizes,
    get_physical_plan,
)


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE so that coalescing small partitions does not hide skew."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.mark.usefixtures("no_broadcasts", "fixed_partitions")
@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_spreads_hot_key_across_partitions(spark, hot_key):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    df = spark.range(16_000, numPartitions=8).select(key.alias("key"))
    lookup = spark.range(500).select(col("id").cast("int").alias("key"), "id")

    joined = lookup_join(df, lookup, ["key"])

    assert row_multiset(joined) == row_multiset(df.join(lookup, "key", "left"))
    assert max(partition_sizes(joined)) < 16_000 / 5


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("limit, is_broadcast", [(50, True), (49, False)])
def test_lookup_join_broadcasts_hot_keys_only_within_row_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_ROWS", limit)
    df, lookup = (
        spark.range(size).select((col("id") % 1).alias("key")) for size in (9000, 50)
    )
    assert (
        "Broadcast" in get_physical_plan(lookup_join(df, lookup, ["key"]))
    ) == is_broadcast


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_upsert_returns_same_rows_with_and_without_broadcast(spark, threshold):
    existing = make_dataframe(
        spark, "key int, version int", [(1, 0), (1, 0), (2, 0), (2, 0), (None, 0)]
    )
    batch = make_dataframe(spark, "key int, version int", [(2, 1), (None, 1)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        merged = row_multiset(upsert_versions(existing, batch, "key", ["version"]))
    assert merged == row_multiset([(1, 0), (1, 0), (2, 1), (None, 1)])


def test_bulk_date_conversion_matches_per_row_parsing(spark):
    days = (
        date(1999, 12, 1) + timedelta(days=offset) for offset in range(0, 15_000, 7)
    )
    raw_dates = [
        *VALID_DATES,
        *INVALID_DATES,
        *(f"{day.month}/{day.day}/{day.year}" for day in days),
    ]
    df = make_dataframe(
        spark,
        "text string, a string, b string",
        zip(raw_dates, raw_dates, reversed(raw_dates)),
    )

    for convert in (type_dates, keep_dated):
        assert row_multiset(convert(df, "a", "b", bulk=True)) == row_multiset(
            convert(df, "a", "b")
        )


def test_as_of_join_matches_latest_event_even_with_null_value(spark):
    days = [date(2024, 1, number) for number in range(1, 6)]
    events = [
        (1, days[1], "old"),
        (1, days[3], None),
        (None, days[0], "no key"),
        (1, None, "no day"),
    ]
    left_rows = [
        (1, days[0]),
        (1, days[1]),
        (1, days[2]),
        (1, days[4]),
        (1, None),
        (None, days[4]),
    ]

    result = as_of_join(
        make_dataframe(spark, "key int, day date", left_rows),
        make_dataframe(spark, "key int, day date, value string", events),
        ["key"],
        "day",
        "event",
    )

    matches = [None, (days[1], "old"), (days[1], "old"), (days[3], None), None, None]
    assert row_multiset(result) == row_multiset(
        (*row, match) for row, match in zip(left_rows, matches)
    )


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize("by_group", [False, True])
def test_row_numbers_are_consecutive_and_ordered_nulls_first(spark, by_group):
    rng = Random(1)
    texts = [None, "a", "B", "\uffff", "🚲"]
    records = [(rng.choice([None, 1, 2, 3]), rng.choice(texts)) for _ in range(300)]
    df = make_dataframe(spark, "day int, text string", records).repartition(5)
    sizes = df.groupBy("day").agg(F.count("*").alias("size")) if by_group else None

    numbered = number_rows(df, ["day", "text"], "id", first=10, group_sizes=sizes)

    sorted_records = sorted(records, key=lambda row: (row[0] or 0, row[1] or ""))
    assert row_multiset(numbered) == row_multiset(
        (number, *row) for number, row in enumerate(sorted_records, 10)
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_row_numbering_spreads_duplicates_across_partitions(spark):
    day = when(col("id") % 2 == 0, 500).otherwise(col("id") % 1000)
    df = spark.range(240_000, numPartitions=8).select(day.alias("day"))
    sizes = df.groupBy("day").agg(F.count("*").alias("size"))

    numbered = number_rows(df, ["day"], "id", group_sizes=sizes)

    assert max(partition_sizes(numbered)) < 240_000 / 4
    assert has_same_rows(spark.range(1, 240_001), numbered)


def test_percentiles_are_exact_with_ties_negatives_and_close_values(spark):
    rng = Random(2)
    groups = {
        "wide": [Decimal(rng.randint(-(10**9), 10**12)) / 100 for _ in range(301)],
        "close": [Decimal(10**24 + rng.randint(0, 40)) / 10_000 for _ in range(200)],
        "single": [Decimal(0)],
    }
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentiles = [1, 20, 50, 100]

    result = exact_percentiles(
        make_dataframe(spark, "name string, value decimal(38,4)", records),
        ["name"],
        "value",
        percentiles,
    )

    assert row_multiset(result) == row_multiset(
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * pct / 100) - 1]
                for pct in percentiles
            ),
        )
        for name, values in groups.items()
    )


def test_connected_components_resolves_long_and_disjoint_chains(spark):
    nodes = list(range(-20, 60))
    Random(3).shuffle(nodes)
    chains = [nodes[:70], nodes[70:78], nodes[78:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]

    result = connected_components(
        make_dataframe(spark, "a bigint, b bigint", [*edges, edges[0], (99, 99)])
    )

    assert row_multiset(result) == row_multiset(
        (node, min(chain)) for chain in chains for node in sorted(chain)[1:]
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_connected_components_propagates_lowest_id_through_hub(spark):
    hub_edges = spark.range(10, 20_000).select("id", lit(5).cast("bigint"))
    edges = make_dataframe(spark, "a bigint, b bigint", [(19_999, 1)]).union(hub_edges)

    assert connected_components(edges).groupBy("root").count().collect() == [
        (1, 19_991)
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_are_exact_for_mixed_basket_sizes(spark, min_baskets, threshold):
    rng = Random(4)
    sizes = [rng.choice([1, 2, 3, 9, 9, 25]) for _ in range(18)]
    baskets = [sorted(rng.sample(range(30), size)) for size in sizes]
    records = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items = make_dataframe(spark, "basket int, item int", records)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result = row_multiset(
            pairs.find_frequent_pairs(basket_items, min_baskets, large_size=4)
        )

    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert result == row_multiset(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_frequent_pairs_counts_huge_baskets_without_enumerating_all_pairs(spark):
    huge = spark.range(200_000).select(col("id") % 2, floor(col("id") / 2))
    small = make_dataframe(
        spark, "basket bigint, item bigint", [(2, 5), (2, 6), (2, 500_000)]
    )

    assert row_multiset(
        pairs.find_frequent_pairs(small.union(huge), min_baskets=3)
    ) == row_multiset([(5, 6, 3)])


def test_materializes_only_pairs_that_can_reach_min_support(spark, monkeypatch):
    materialized = {}
    monkeypatch.setattr(
        pairs,
        "materialize",
        lambda df, name: materialized.setdefault(name, materialize(df, name)),
    )
    # Each grid row and column is a basket; items on the diagonal also share a smaller basket.
    cells = [(row, column) for row in range(40) for column in range(40)]
    records = [
        (basket, 40 * row + column)
        for row, column in cells
        for basket in (row, 40 + column)
    ]
    records += [(100 + item, item) for item in range(1600)] + [
        (80, 41 * n) for n in range(35)
    ]
    records += [(basket, item) for basket in (81, 82, 83) for item in (0, 41)] + [
        (84, 1),
        (84, 2),
    ]

    result = pairs.find_frequent_pairs(
        make_dataframe(spark, "basket int, item int", records), min_baskets=3
    )

    assert row_multiset(result) == row_multiset([(0, 41, 4)])
    assert materialized["pairs"].count() == 1


def test_reconcile_matches_duplicates_one_to_one_and_is_null_safe(spark):
    view = make_dataframe(
        spark, "a int, b string", [(1, "x")] * 3 + [(None, None), (2, "y")]
    )
    table = make_dataframe(spark, "a int, b string", [(1, "x"), (None, None), (2, "Y")])

    assert reconcile(view, table).first().asDict() == {
        "view_rows": 5,
        "table_rows": 3,
        "missing_rows": 3,
        "extra_rows": 1,
    }


@pytest.mark.parametrize(
    "other, is_same",
    [
        ([(2, 2), (1, None), (2, 2)], True),
        ([(None, 1), (2, 2), (2, 2)], False),
        ([(1, None), (1, None), (2, 2)], False),
        ([(1, None)], False),
    ],
)
def test_fingerprints_detect_changed_null_positions_and_duplicate_counts(
    spark, other, is_same
):
    df = make_dataframe(spark, "a int, b int", [(1, None), (2, 2), (2, 2)])
    assert has_same_rows(df, make_dataframe(spark, "a int, b int", other)) == is_same


def test_batch_filters_assign_each_row_to_exactly_one_batch(spark):
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 6, 30), date(2024, 7, 1)]
    df = make_dataframe(spark, "load_date date", [(day,) for day in days])

    filters = build_batch_filters([date(2024, 7, 1), date(2024, 1, 1)])

    batches = [
        [day for (day,) in df.filter(predicate).collect()]
        for predicate in filters.values()
    ]
    assert batches == [days[:1], days[1:3], days[3:]]
