"""Column expressions for parsing the feeds' CSV text while preserving malformed records.

Spark's CSV reader pads short records and truncates long ones to fit a schema. Ingestion and
validation need the raw records, so they split lines with these expressions instead.

The format is comma-delimited with one record per line. A field may be enclosed in double quotes,
inside which a backslash escapes a quote or a backslash. All other backslashes are literal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_AND_COMMA_PATTERN = rf"(?s)\G({_QUOTED_FIELD_PATTERN}|[^,]*+),"
_SIMPLE_QUOTED_LINE_PATTERN = r'\A"[^"\\]*+"(?:,"[^"\\]*+")*+\z'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings, dropping empty lines."""
    return array_remove(split(_replace(text, "\r\n", "\n"), "\n"), "")


def drop_byte_order_mark(text: Column) -> Column:
    """Strip the leading byte order mark (BOM), if present."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed values. Empty fields become empty strings.

    Lines without quotes and fully quoted lines without escapes use equivalent fast paths.
    A field with malformed quoting is preserved as is, up to the next comma.
    """
    tokens = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN))
    simple_quoted_fields = split(_replace(_strip_outer_chars(line), '","', "\n"), "\n")
    return (
        when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_SIMPLE_QUOTED_LINE_PATTERN), simple_quoted_fields)
        .otherwise(transform(tokens, _unquote))
    )


def to_quoted_csv(lines: Column) -> Column:
    """Serialize lines as one CSV string, double-quoting each value and ending each line in LF."""
    text = array_join(lines, "\n")
    # With no quotes or backslashes, every comma is a delimiter and nothing needs escaping.
    can_use_fast_path = (text != "") & ~text.contains('"') & ~text.contains("\\")
    bulk_quoted = _wrap_in_quotes(_replace(_replace(text, ",", '","'), "\n", '"\n"'))
    per_line_quoted = array_join(transform(lines, _quote_values), "\n")
    return concat(
        when(can_use_fast_path, bulk_quoted).otherwise(per_line_quoted), lit("\n")
    )


def _quote_values(line: Column) -> Column:
    # Values never contain a newline, so it is a safe temporary delimiter during escaping.
    values = array_join(split_fields(line), "\n")
    escaped = _replace(_replace(values, "\\", "\\\\"), '"', '\\"')
    return _wrap_in_quotes(_replace(escaped, "\n", '","'))


def _wrap_in_quotes(text: Column) -> Column:
    return concat(lit('"'), text, lit('"'))


def _unquote(token: Column) -> Column:
    unescaped = regexp_replace(_strip_outer_chars(token), r'\\(["\\])', "$1")
    return when(token.rlike(rf"(?s)\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
        token
    )


def _strip_outer_chars(text: Column) -> Column:
    return substr(text, lit(2), length(text) - 2)


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
