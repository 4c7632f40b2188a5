"""Star schema definitions shared by the catalog views and the materialized tables.

Each definition is a Spark SQL template with a placeholder for every silver table it reads. This
module binds the placeholders to DataFrames; ``spokehouse.gold.views`` binds them to Parquet paths.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.date_columns import type_dates
from spokehouse.operators.numbering import number_rows
from spokehouse.sources.datasets import CUSTOMERS, TERRITORIES

PURCHASE = "Purchase"
RETURN = "Return"

FACT_ID = "sales_fact_id"
FACT_SCHEMA = """
    sales_fact_id bigint, transaction_date date, order_number string, product_key bigint,
    customer_key bigint, sales_territory_key bigint, order_line_item int, quantity int,
    transaction_type string, return_date date, return_quantity int, stock_date date,
    net_quantity bigint
"""

# IDs are ordered by date and product. The other columns break ties to keep IDs deterministic.
FACT_SORT_COLUMNS = (
    "transaction_date",
    "product_key",
    "order_number",
    "customer_key",
    "sales_territory_key",
    "order_line_item",
    "quantity",
    "transaction_type",
    "return_quantity",
    "stock_date",
)

_TRANSACTIONS_SQL = f"""
    SELECT order_date AS transaction_date, order_number, product_key, customer_key,
           territory_key AS sales_territory_key, order_line_item, order_quantity AS quantity,
           '{PURCHASE}' AS transaction_type, NULL AS return_date, 0 AS return_quantity, stock_date,
           bigint(order_quantity) AS net_quantity{{carried}}
    FROM {{sales}}
    UNION ALL
    SELECT return_date, NULL, product_key, NULL,
           territory_key, NULL, 0,
           '{RETURN}', return_date, return_quantity, NULL,
           -bigint(return_quantity){{carried}}
    FROM {{returns}}
"""

HIERARCHY_SQL = """
    SELECT product.*, category_name, subcategory_name
    FROM {products} AS product
    JOIN {subcategories} USING (product_subcategory_key)
    JOIN {categories} USING (product_category_key)
"""

PRODUCTS_DIM_SQL = f"""
    SELECT product_key, product_name, substring_index(product_name, ' ', 1) AS base_product_name,
           category_name, subcategory_name
    FROM ({HIERARCHY_SQL})
"""

CUSTOMERS_DIM_SQL = (
    f"SELECT {', '.join(CUSTOMERS.columns)}, fullname FROM {{customers}}"
)

TERRITORIES_DIM_SQL = f"SELECT {', '.join(TERRITORIES.columns)} FROM {{territories}}"

# Look up day and month names by index, because date formatting depends on the session time zone.
CALENDAR_DIM_SQL = """
    SELECT calendar_date,
           dayofweek(calendar_date) AS day_of_week_number,
           elt(dayofweek(calendar_date), 'Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday',
               'Friday', 'Saturday') AS day_of_week_name,
           month,
           elt(month, 'January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
               'September', 'October', 'November', 'December') AS month_name,
           year
    FROM {calendar}
"""


def build_transactions_sql(extra_columns: Sequence[str] = ()) -> str:
    """Return the SQL template for ``transactions``."""
    return _TRANSACTIONS_SQL.replace(
        "{carried}", "".join(f", {name}" for name in extra_columns)
    )


def transactions(
    sales: DataFrame, returns: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the fact rows without IDs: one per order line and one per return.

    Returns have no order reference, so the two sources are unioned rather than joined. Dates keep
    their input type (date or string). ``extra_columns`` are passed through from both sources.
    """
    return sales.sparkSession.sql(
        build_transactions_sql(extra_columns), sales=sales, returns=returns
    )


def with_typed_dates(df: DataFrame) -> DataFrame:
    """Convert all three date columns of the transactions to the date type."""
    return type_dates(
        type_dates(df, "return_date"), "transaction_date", "stock_date", bulk=True
    )


def with_fact_ids(
    df: DataFrame, first_id: int = 1, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Parse the date columns and assign consecutive IDs starting at ``first_id``.

    ``tie_breakers`` lists extra columns used to order otherwise identical rows.
    """
    date_col = "transaction_date"
    raw_date_counts = df.groupBy(date_col).count()
    daily_counts = (
        type_dates(raw_date_counts, date_col)
        .groupBy(date_col)
        .agg(F.sum("count").alias("size"))
    )
    return number_rows(
        with_typed_dates(df),
        [*FACT_SORT_COLUMNS, *tie_breakers],
        FACT_ID,
        first_id,
        daily_counts,
    )


def sales_fact(sales: DataFrame, returns: DataFrame, first_id: int = 1) -> DataFrame:
    """Build the fact table of all purchases and returns, with sequential IDs."""
    return with_fact_ids(transactions(sales, returns), first_id)


def join_product_hierarchy(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add ``category_name`` and ``subcategory_name`` to products, dropping unmatched products."""
    return products.sparkSession.sql(
        HIERARCHY_SQL,
        products=products,
        subcategories=subcategories,
        categories=categories,
    )


def products_dim(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build the product dimension with denormalized hierarchy names, excluding cost and price."""
    return products.sparkSession.sql(
        PRODUCTS_DIM_SQL,
        products=products,
        subcategories=subcategories,
        categories=categories,
    )


def customers_dim(customers: DataFrame) -> DataFrame:
    """Build the customer dimension from silver: all source attributes plus the full name."""
    return customers.sparkSession.sql(CUSTOMERS_DIM_SQL, customers=customers)


def territories_dim(territories: DataFrame) -> DataFrame:
    """Build the territory dimension with region, country and continent."""
    return territories.sparkSession.sql(TERRITORIES_DIM_SQL, territories=territories)


def calendar_dim(calendar: DataFrame) -> DataFrame:
    """Build the calendar dimension from the silver calendar. Weeks start on Sunday (day 1)."""
    return calendar.sparkSession.sql(CALENDAR_DIM_SQL, calendar=calendar)
