"""Silver transformations: parse date columns and add derived columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import month, year

from spokehouse.functions.text import full_name
from spokehouse.operators.date_columns import type_dates
from spokehouse.sources.datasets import CALENDAR, CUSTOMERS, SALES, Dataset


def refine(df: DataFrame, dataset: Dataset, *extra_columns: str) -> DataFrame:
    """Return the dataset's silver columns, followed by any ``extra_columns`` such as the load date.

    Adds ``month`` and ``year`` to the calendar, and ``fullname`` to customers. No rows are cleaned
    or dropped: silver has the same rows as its source, including duplicates.
    """
    typed_df = type_dates(df, *dataset.date_columns, bulk=dataset == SALES)
    derived_columns = []
    if dataset == CALENDAR:
        derived_columns = [
            month("calendar_date").alias("month"),
            year("calendar_date").alias("year"),
        ]
    elif dataset == CUSTOMERS:
        derived_columns = [full_name().alias("fullname")]
    return typed_df.select(*dataset.columns, *derived_columns, *extra_columns)
