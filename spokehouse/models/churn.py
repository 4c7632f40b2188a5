"""Churn prediction: which customers will make no purchase in the coming months.

The model trains on point-in-time customer features taken one or more horizons before the cutoff,
labelled by whether the customer purchased again. No data on or after the cutoff is used to train.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    isnotnull,
    lit,
    log1p,
    sqrt,
    when,
)

from spokehouse.gold.measures import filter_valid_customer_lines
from spokehouse.sources.tables import materialize

_LOOKBACK_DAYS = {"days_half_year": 182, "days_quarter": 91}
_HABIT_COLUMNS = ("recency_days", "days_ever", *_LOOKBACK_DAYS)
# Each extra day of inactivity has a diminishing effect, so very old outliers cannot skew the fit.
_WEIGHT_HALF_LIFE_DAYS = 730


@dataclass(frozen=True)
class ChurnModel:
    """Logistic regression on a customer's recency and purchase-day counts."""

    intercept: float
    weights: Sequence[float]

    def probability(self) -> Column:
        """Return the churn probability expression for rows from ``compute_purchase_features``."""
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, _build_feature_columns())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


# Without usable training data, churn probability is 50% after 116 inactive days and keeps rising.
_FALLBACK_MODEL = ChurnModel(intercept=-2.0, weights=[0.2])


def predict_churn(
    sales: DataFrame, cutoff: date, horizon_months: int = 6, training_origins: int = 2
) -> DataFrame:
    """Return predicted and actual churn for every customer who purchased before the cutoff.

    ``churn_probability`` is the probability of no purchase within ``horizon_months`` from the
    cutoff, and ``churned`` is the outcome observed in ``sales``. The model trains on
    ``training_origins`` earlier dates, one horizon apart; more origins help when the history is
    long and stable. Features at each origin cover all of the customer's earlier purchases.
    """
    purchase_days = (
        filter_valid_customer_lines(sales)
        .select("customer_key", "order_date")
        .distinct()
    )
    purchase_days = materialize(purchase_days, "buying-days")
    history = purchase_days.filter(col("order_date") < cutoff)
    model = train_churn_model(history, cutoff, horizon_months, training_origins)
    return compute_purchase_features(
        purchase_days, [lit(cutoff)], horizon_months
    ).select(
        "customer_key",
        "recency_days",
        "churned",
        model.probability().alias("churn_probability"),
    )


def compute_purchase_features(
    purchase_days: DataFrame, origins: Sequence[Column], horizon_months: int
) -> DataFrame:
    """Compute each customer's features before each origin and the ``churned`` label after it."""
    order_date = col("order_date")
    origin = col("origin")
    age_days = when(order_date < origin, datediff(origin, order_date))
    is_in_horizon = (order_date >= origin) & (
        order_date < add_months(origin, horizon_months)
    )
    return (
        purchase_days.withColumn("origin", explode(array(*origins)))
        .groupBy("customer_key", "origin")
        .agg(
            F.min(age_days).alias("recency_days"),
            count(age_days).alias("days_ever"),
            *(
                count_if(age_days <= days).alias(name)
                for name, days in _LOOKBACK_DAYS.items()
            ),
            (~bool_or(is_in_horizon)).alias("churned"),
        )
        .filter(isnotnull("recency_days"))
    )


def train_churn_model(
    history: DataFrame, cutoff: date, horizon_months: int, training_origins: int
) -> ChurnModel:
    """Fit the churn model on the distinct purchase days before the cutoff."""
    steps = range(1, training_origins + 1)
    origins = [add_months(lit(cutoff), -step * horizon_months) for step in steps]
    # Aggregate customers with identical features and label into one weighted training example.
    features = compute_purchase_features(history, origins, horizon_months)
    examples = features.groupBy(
        *_HABIT_COLUMNS, col("churned").cast("double").alias("label")
    ).count()
    examples = materialize(examples, "churn-examples")
    if examples.select("label").distinct().count() < 2:
        return _FALLBACK_MODEL
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=1e-4
    )
    model = regression.fit(
        examples.withColumn(
            "features", array_to_vector(array(*_build_feature_columns()))
        )
    )
    # Round for reproducibility: the last digits depend on task completion order.
    return ChurnModel(
        round(model.intercept, 6), model.coefficients.toArray().round(6).tolist()
    )


def _build_feature_columns() -> list[Column]:
    days = col("recency_days")
    recency = sqrt(days / (1 + days / _WEIGHT_HALF_LIFE_DAYS))
    frequency = log1p("days_ever")
    return [recency, frequency, recency * frequency, *map(log1p, _LOOKBACK_DAYS)]
