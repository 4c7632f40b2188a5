"""Expressions for counts, monetary amounts and ratios. Amounts use decimals so sums are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

PRICE_TYPE = "decimal(18,4)"
MONEY_TYPE = "decimal(38,4)"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_PRICE_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,4})?\z"


def parse_number(text: Column, sql_type: str) -> Column:
    """Strictly parse an ``int``, ``bigint`` or price, returning null if invalid or out of range.

    A plain cast would also accept whitespace, plus signs and exponents, and lose extra decimals.
    """
    pattern = _PRICE_PATTERN if sql_type == PRICE_TYPE else _INTEGER_PATTERN
    return when(text.rlike(pattern), text.try_cast(sql_type))


def total(values: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def money_total(amounts: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 for empty or all-null input."""
    return total(amounts).cast(MONEY_TYPE)


def sum_amount(quantity_col: str, price_col: str = "product_price") -> Column:
    """Sum quantity times price as an exact decimal, ignoring rows where either is null."""
    return money_total(col(quantity_col) * col(price_col))


def whole_amount(amount: Column) -> Column:
    """Round an amount to cents and then to a whole number, as shown in the ranking reports.

    Both steps round half away from zero, so 2.497 becomes 2.50 and then 3.
    """
    return F.round(F.round(amount, 2), 0).cast("decimal(38,0)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero or either operand is null."""
    numerator, denominator = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    # Adding 0.0 normalizes -0.0 (zero divided by a negative number) to 0.0.
    return try_divide(numerator.cast("double"), denominator.cast("double")) + 0.0
