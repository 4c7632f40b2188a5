"""Identity resolution: cluster the accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    to_json,
    trim,
    when,
)

from spokehouse.functions.text import is_non_empty, lower_ascii
from spokehouse.operators.components import connected_components
from spokehouse.operators.date_columns import type_dates
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.tables import materialize


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Return each account's cluster key (the cluster's lowest customer key) and cluster size.

    Accounts match on email address, ignoring case and surrounding spaces, or on first name, last
    name and birth date. Matching is transitive, so one person's duplicate registrations form a
    single cluster and do not inflate customer counts or churn.
    """
    components = connected_components(_build_account_edges(customers)).toDF(
        "customer_key", "cluster_key"
    )
    cluster_sizes = components.groupBy("cluster_key").agg(
        (count("*") + 1).alias("cluster_size")
    )
    accounts = (
        customers.select("customer_key")
        .join(components, "customer_key", "left")
        .withColumn("cluster_key", coalesce("cluster_key", "customer_key"))
    )
    return lookup_join(
        accounts, cluster_sizes, ["cluster_key"], keys_from=components
    ).select(
        "customer_key",
        "cluster_key",
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_account_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the lowest customer key per shared match key, avoiding all-pairs edges."""
    email_key = lower_ascii(trim("email_address"))
    person_key = to_json(
        array("first_name", "last_name", col("birth_date").cast("string"))
    )
    has_person_key = (
        is_non_empty("first_name") & is_non_empty("last_name") & isnotnull("birth_date")
    )
    match_key_array = array(
        when(col("email_address").contains("@"), concat(lit("email "), email_key)),
        when(has_person_key, concat(lit("person "), person_key)),
    )
    accounts = type_dates(customers, "birth_date")
    match_keys = accounts.select(
        "customer_key", explode(match_key_array).alias("trait")
    )
    match_keys = materialize(match_keys.filter(isnotnull("trait")), "traits")
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("customer_key").alias("lowest"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    return lookup_join(match_keys, shared_keys, ["trait"], "inner").select(
        "customer_key", "lowest"
    )
