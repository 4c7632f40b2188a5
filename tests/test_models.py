"""Models outperform simple baselines on the holdout period, without data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from spokehouse.analytics.customers import buyer_profiles
from spokehouse.crosscheck import load_crosscheck_sql
from spokehouse.functions.dates import parse_date
from spokehouse.models import churn, demand, jobs, recommendations, segments
from spokehouse.sources.datasets import PRODUCTS, SALES
from spokehouse.sources.feeds import FeedReader
from tests.support import row_multiset, feed, make_dataframe, run_duckdb


def get_exact_result(name, data_dir):
    return run_duckdb(load_crosscheck_sql(name), data_dir).to_pandas()


def pandas_row_multiset(pdf):
    return row_multiset(pdf.itertuples(index=False))


@pytest.fixture(params=["awkward_feeds", "empty_feeds"])
def odd_feeds(request):
    return request.getfixturevalue(request.param)


def within_cluster_sum_of_squares(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_segments_are_tighter_than_single_feature_quintiles(spark, samples):
    segmented = jobs.customer_segments(spark, str(samples / "sf0.01"))
    result = segmented.orderBy("customer_key").toPandas()
    log_rfm = np.log1p(
        result[["recency_days", "orders", "revenue"]].astype(float).clip(lower=0).values
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = result.segment.values

    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    for feature in points.T:
        quintiles = feature.argsort(kind="stable").argsort() * 5 // len(points)
        assert within_cluster_sum_of_squares(
            points, labels
        ) <= within_cluster_sum_of_squares(points, quintiles)


def test_segments_do_not_depend_on_row_order(spark, sample_feeds):
    feeds = FeedReader(spark, sample_feeds)
    profiles = buyer_profiles(feeds.sales, feeds.products)
    reordered = profiles.repartition(5).sortWithinPartitions(desc("revenue"))
    assert row_multiset(segments.segment_customers(profiles)) == row_multiset(
        segments.segment_customers(reordered)
    )


def test_identical_buyers_share_one_segment(spark):
    schema = (
        "customer_key bigint, recency_days int, orders bigint, revenue decimal(38,4)"
    )
    result = segments.segment_customers(
        make_dataframe(spark, schema, [(1, 0, 1, -5), (2, 0, 1, -5)])
    )
    assert [row.segment for row in result.collect()] == [0, 0]


def test_segments_preserve_profiles_on_edge_case_feeds(spark, odd_feeds):
    result = jobs.customer_segments(spark, odd_feeds).where(
        col("segment").between(0, 4)
    )
    assert row_multiset(result.drop("segment")) == pandas_row_multiset(
        get_exact_result("analytics/buyer_profiles", odd_feeds)
    )


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_model_beats_recency_and_constant_baselines(spark, samples):
    result = jobs.churn_prediction(spark, str(samples / "sf0.01")).toPandas()

    recency_auc = area_under_curve(result.recency_days, result.churned)
    assert area_under_curve(result.churn_probability, result.churned) > recency_auc
    assert (
        (result.churn_probability - result.churned) ** 2
    ).mean() < result.churned.var(ddof=0)


def test_churn_labels_match_reference_on_edge_case_feeds(spark, odd_feeds):
    result = jobs.churn_prediction(spark, odd_feeds).where(
        col("churn_probability").between(0, 1)
    )
    expected = get_exact_result("models/churn_outcomes", odd_feeds)
    assert row_multiset(result.drop("churn_probability")) == pandas_row_multiset(
        expected
    )


@pytest.mark.parametrize(
    "days",
    [
        {1: ["9/1/2023"], 2: ["12/1/2023"]},
        {1: ["6/1/2023"], 2: ["6/1/2023", "12/1/2023"]},
    ],
)
def test_churn_model_handles_minimal_training_data(spark, days):
    lines = [
        {"customer_key": key, "order_date": day} for key in days for day in days[key]
    ]
    result = churn.predict_churn(feed(spark, SALES, *lines), date(2024, 1, 1)).collect()
    assert [0 <= row.churn_probability <= 1 for row in result] == [True, True]


def test_forecast_beats_last_quarter_mean_baseline(spark, samples):
    expected = get_exact_result("models/weekly_demand", samples / "sf0.1")
    result = jobs.demand_forecast(spark, str(samples / "sf0.1")).toPandas()

    actuals_columns = ["product_subcategory_key", "week_start", "actual_units"]
    assert pandas_row_multiset(result[actuals_columns]) == pandas_row_multiset(
        expected[actuals_columns]
    )
    baseline_error = (expected.actual_units - expected.recent_mean).abs().sum()
    assert (
        result.actual_units - result.forecast_units
    ).abs().sum() < 0.75 * baseline_error


def test_forecast_covers_every_week_on_edge_case_feeds(spark, odd_feeds):
    result = jobs.demand_forecast(spark, odd_feeds).where(
        col("forecast_units").between(0, 1e30)
    )
    expected = get_exact_result("models/weekly_demand", odd_feeds).drop(
        columns="recent_mean"
    )
    assert row_multiset(result.drop("forecast_units")) == pandas_row_multiset(expected)


def test_forecast_totals_extrapolates_growth_or_stays_flat_for_short_history():
    growing = {week: 1000 * 1.2 ** (week / 52) for week in range(-120, 0)}
    assert demand.forecast_totals(growing, 2) == pytest.approx(
        [1000, 1000 * 1.2 ** (1 / 52)]
    )
    assert demand.forecast_totals({-3: 1, -2: 10, -1: 20}, 2) == pytest.approx(
        [29 / 1.9] * 2
    )
    assert demand.forecast_totals({}, 1) == [0]


def test_forecast_zero_fills_missing_weeks_but_ignores_outlier_date():
    sparse = dict.fromkeys(range(-160, 0, 4), 100)
    assert sum(demand.forecast_totals(sparse, 12)) == pytest.approx(300, rel=0.01)
    with_outlier = demand.forecast_totals(
        {-6496: 1, **dict.fromkeys(range(-30, 0), 50)}, 13
    )
    assert with_outlier == pytest.approx([50] * 13)


def test_forecast_uses_older_years_and_does_not_cap_fast_growth():
    steady = dict.fromkeys(range(-400, 0), 100)
    assert demand.forecast_totals(steady, 1) == pytest.approx([100])
    assert demand.forecast_totals(steady | {-260: 5000}, 1)[0] > 130
    tripling = {week: 1000 * 3 ** (week / 52) for week in range(-120, 0)}
    assert demand.forecast_totals(tripling, 1) == pytest.approx([1000])


def test_forecast_handles_history_ending_years_before_cutoff(spark):
    days = (date(2021, 1, 3) - timedelta(days=offset) for offset in range(800))
    lines = (
        {"order_date": f"{day:%m/%d/%Y}", "product_key": 1, "order_quantity": 10}
        for day in days
    )
    products = feed(spark, PRODUCTS, {"product_key": 1, "product_subcategory_key": 1})
    result = demand.demand_forecast(
        feed(spark, SALES, *lines), products, date(2024, 7, 1)
    )
    assert [row.forecast_units for row in result.collect()] == pytest.approx([70] * 13)


def test_churn_probability_increases_with_days_since_last_order(spark):
    lines = [
        {"customer_key": year, "order_date": f"1/1/{year}"}
        for year in (1900, 2015, 2020)
    ]
    result = churn.predict_churn(
        feed(spark, SALES, *lines), date(2024, 1, 1), training_origins=4
    )
    probabilities = [
        row.churn_probability for row in result.orderBy("customer_key").collect()
    ]
    assert probabilities[0] > probabilities[1] > probabilities[2]


def get_recommendations_and_purchases(spark, data_dir):
    """Return each buyer's validated recommendations, past purchases and holdout purchases."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recs = defaultdict(list)
    for customer, product, is_history in pandas_row_multiset(
        get_exact_result("models/bought_products", data_dir)
    ):
        (history if is_history else holdout)[customer].add(product)
    rows = jobs.product_recommendations(spark, data_dir).collect()
    for customer, rank, product in sorted(rows):
        recs[customer].append(product)
        assert rank == len(recs[customer])

    catalogue = set().union(*history.values())
    assert set(recs) <= set(history)
    for customer, purchased in history.items():
        assert set(recs[customer]) <= catalogue and purchased.isdisjoint(recs[customer])
        expected_length = min(10, len(catalogue) - len(purchased))
        assert len(set(recs[customer])) == len(recs[customer]) == expected_length
    return recs, history, holdout


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, samples):
    recs, history, holdout = get_recommendations_and_purchases(
        spark, str(samples / "sf0.1")
    )
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def get_best_sellers(customer):
        return islice(
            (product for product in ranking if product not in history[customer]), 10
        )

    hits = sum(not holdout[customer].isdisjoint(recs[customer]) for customer in history)
    baseline_hits = sum(
        not holdout[customer].isdisjoint(get_best_sellers(customer))
        for customer in history
    )
    assert hits > 1.1 * baseline_hits


@pytest.mark.usefixtures("no_broadcasts")
def test_recommends_remaining_products_when_most_are_already_purchased(
    spark, odd_feeds
):
    get_recommendations_and_purchases(spark, odd_feeds)


@pytest.mark.parametrize(
    "model, outcome",
    [
        (lambda sales, products, cutoff: churn.predict_churn(sales, cutoff), "churned"),
        (demand.demand_forecast, "actual_units"),
        (recommendations.product_recommendations, "none"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, sample_feeds, model, outcome
):
    feeds = FeedReader(spark, sample_feeds)
    cutoff = date(2024, 1, 1)
    history = feeds.sales.where(parse_date("order_date") < cutoff)

    with_holdout = model(feeds.sales, feeds.products, cutoff)
    without_holdout = model(history, feeds.products, cutoff)

    assert row_multiset(with_holdout.drop(outcome)) == row_multiset(
        without_holdout.drop(outcome)
    )
