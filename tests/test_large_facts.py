"""Row numbering and distinct counts on a fact table scale their task count with the row count."""

from pyspark.sql.functions import col, count, floor

from spokehouse.gold import measures
from spokehouse.operators.numbering import number_rows
from tests.support import row_multiset, max_shuffle_partitions


def test_row_numbering_partitions_scale_with_row_count(spark, small_tasks):
    df = spark.range(20_000).withColumn("day", floor(col("id") / 20))
    sizes = df.groupBy("day").agg(count("*").alias("size"))
    numbered = number_rows(df, ["day", "id"], "number", first=0, group_sizes=sizes)
    assert numbered.filter("number = id").count() == 20_000
    assert max_shuffle_partitions(numbered) >= 20_000 / small_tasks


def test_distinct_count_partitions_scale_with_row_count(spark, small_tasks):
    fact = spark.range(20_000).selectExpr(
        "nullif(id % 2, 0) AS country",
        "concat('SO', id DIV 4) AS order_number",
        "if(id < 6000, id, NULL) AS customer_key",
    )
    counts = measures.count_orders_and_buyers(fact, ["country"])
    assert row_multiset(counts) == row_multiset([(None, 5000, 3000), (1, 5000, 3000)])
    assert max_shuffle_partitions(counts) >= 20_000 / small_tasks
