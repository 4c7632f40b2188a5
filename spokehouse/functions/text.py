"""String column expressions for names, labels and incomes."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    lit,
    octet_length,
    rlike,
    substring_index,
    translate,
    when,
)

_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9 ._-]{0,99}\z"


def full_name() -> Column:
    """Concatenate a customer's prefix, first name and last name with spaces, skipping nulls."""
    return concat_ws(" ", "name_prefix", "first_name", "last_name")


def base_product(product_name: Column | str) -> Column:
    """Extract the name up to its first space, which is shared by all size and colour variants."""
    return substring_index(product_name, " ", 1)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase only the ASCII letters A to Z, regardless of locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty."""
    return coalesce(octet_length(text) > 0, lit(False))


def is_safe_name(name: Column | str) -> Column:
    """Check that a file or directory name is safe, rejecting hidden names and path traversal."""
    return coalesce(rlike(name, lit(_SAFE_NAME_PATTERN)), lit(False))


def income_band(income: Column | str, width: int = 25_000) -> Column:
    """Return the band's lower bound for an income such as ``$70,000``, or null if unparseable."""
    digits = translate(income, "$, ", "")
    amount = when(digits.rlike(r"\A[0-9]{1,9}\z"), digits.try_cast("bigint"))
    return floor(amount / width) * width
