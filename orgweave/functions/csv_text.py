"""Column expressions that parse a CSV line into fields.

A field that starts with a double quote extends to its closing quote, and within it a backslash escapes
a quote or a backslash. Elsewhere both are literal characters. ``from_csv`` parses the same dialect
but cannot report why a line is malformed. The quantifiers are possessive, so long or unterminated
fields are scanned in linear time without growing the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\["\\]?+)*+"|(?!")[^,]*+)'


def is_well_quoted(line: Column) -> Column:
    """Check that every quoted field is closed and followed by a comma or the end of the line."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape the value. Unquoted fields are returned unchanged."""
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.regexp_replace(content, r'\\(["\\])', "$1")
    ).otherwise(field)
