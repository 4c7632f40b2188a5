"""Definitions of the eight retail datasets: bronze folders, CSV headers and column types."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, split, when

from spokehouse.functions.numbers import PRICE_TYPE


class Field(NamedTuple):
    """A source column's CSV header name, table column name and SQL type."""

    header: str
    name: str
    sql_type: str

    @property
    def is_number(self) -> bool:
        """Whether the field is numeric (a key, count or price)."""
        return self.sql_type not in ("string", "date")

    @property
    def delivered_type(self) -> str:
        """The field's type in a Parquet feed, where dates are still strings."""
        return "string" if self.sql_type == "date" else self.sql_type


@dataclass(frozen=True)
class Dataset:
    """A dataset's schema and its name in each layer.

    Attributes:
        name: The silver table name.
        feed: The Parquet feed name.
        folder: The bronze folder name. A trailing ``*`` matches any suffix.
        fields: The source columns, in CSV header order.
    """

    name: str
    feed: str
    folder: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The names of all source columns."""
        return [field.name for field in self.fields]

    @property
    def date_columns(self) -> list[str]:
        """The names of the columns that arrive as ``M/d/yyyy`` strings."""
        return [field.name for field in self.fields if field.sql_type == "date"]

    def expected_header(self) -> Column:
        """Return the lowercase header names as an array column."""
        return split(lit(",".join(field.header.lower() for field in self.fields)), ",")

    def owns(self, folder: Column) -> Column:
        """Check whether a bronze folder belongs to this dataset."""
        return folder.like(self.folder.replace("*", "%"))


SALES = Dataset(
    name="sales",
    feed="order_lines",
    folder="Sales *",
    fields=(
        Field("OrderDate", "order_date", "date"),
        Field("StockDate", "stock_date", "date"),
        Field("OrderNumber", "order_number", "string"),
        Field("ProductKey", "product_key", "bigint"),
        Field("CustomerKey", "customer_key", "bigint"),
        Field("TerritoryKey", "territory_key", "bigint"),
        Field("OrderLineItem", "order_line_item", "int"),
        Field("OrderQuantity", "order_quantity", "int"),
    ),
)
RETURNS = Dataset(
    name="returns",
    feed="product_returns",
    folder="Returns",
    fields=(
        Field("ReturnDate", "return_date", "date"),
        Field("TerritoryKey", "territory_key", "bigint"),
        Field("ProductKey", "product_key", "bigint"),
        Field("ReturnQuantity", "return_quantity", "int"),
    ),
)
PRODUCTS = Dataset(
    name="products",
    feed="products",
    folder="Products",
    fields=(
        Field("ProductKey", "product_key", "bigint"),
        Field("ProductSubcategoryKey", "product_subcategory_key", "bigint"),
        Field("ProductSKU", "product_sku", "string"),
        Field("ProductName", "product_name", "string"),
        Field("ModelName", "model_name", "string"),
        Field("ProductDescription", "product_description", "string"),
        Field("ProductColor", "product_color", "string"),
        Field("ProductSize", "product_size", "string"),
        Field("ProductStyle", "product_style", "string"),
        Field("ProductCost", "product_cost", PRICE_TYPE),
        Field("ProductPrice", "product_price", PRICE_TYPE),
    ),
)
SUBCATEGORIES = Dataset(
    name="subcategories",
    feed="product_subcategories",
    folder="Product Subcategories",
    fields=(
        Field("ProductSubcategoryKey", "product_subcategory_key", "bigint"),
        Field("SubcategoryName", "subcategory_name", "string"),
        Field("ProductCategoryKey", "product_category_key", "bigint"),
    ),
)
CATEGORIES = Dataset(
    name="categories",
    feed="product_categories",
    folder="Product Categories",
    fields=(
        Field("ProductCategoryKey", "product_category_key", "bigint"),
        Field("CategoryName", "category_name", "string"),
    ),
)
CUSTOMERS = Dataset(
    name="customers",
    feed="customer_accounts",
    folder="Customers",
    fields=(
        Field("CustomerKey", "customer_key", "bigint"),
        Field("Prefix", "name_prefix", "string"),
        Field("FirstName", "first_name", "string"),
        Field("LastName", "last_name", "string"),
        Field("BirthDate", "birth_date", "date"),
        Field("MaritalStatus", "marital_status", "string"),
        Field("Gender", "gender", "string"),
        Field("EmailAddress", "email_address", "string"),
        Field("AnnualIncome", "annual_income", "string"),
        Field("TotalChildren", "total_children", "int"),
        Field("EducationLevel", "education_level", "string"),
        Field("Occupation", "occupation", "string"),
        Field("HomeOwner", "home_owner", "string"),
    ),
)
TERRITORIES = Dataset(
    name="territories",
    feed="territories",
    folder="Territories",
    fields=(
        Field("SalesTerritoryKey", "sales_territory_key", "bigint"),
        Field("Region", "sales_region", "string"),
        Field("Country", "country", "string"),
        Field("Continent", "continent", "string"),
    ),
)
CALENDAR = Dataset(
    name="calendar",
    feed="calendar_days",
    folder="Calendar",
    fields=(Field("Date", "calendar_date", "date"),),
)

DATASETS = (
    SALES,
    RETURNS,
    PRODUCTS,
    SUBCATEGORIES,
    CATEGORIES,
    CUSTOMERS,
    TERRITORIES,
    CALENDAR,
)


def resolve_dataset_name(folder: Column) -> Column:
    """Return the dataset name for a bronze folder, or null if no dataset matches."""
    return coalesce(*(when(dataset.owns(folder), dataset.name) for dataset in DATASETS))
