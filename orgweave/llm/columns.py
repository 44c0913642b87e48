"""Column expressions on full document text, evaluated in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java, \s matches the space character and U+0009 to U+000D.
_WORD_PATTERN = r"\S+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Coalesce null text to an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of regex matches as a long."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def count_words(text: Column) -> Column:
    """Count the words in ``text``, as defined by `split_words`."""
    return count_matches(text, _WORD_PATTERN)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body(value)``, computing ``value`` once. Inlining it in a lambda would recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields to ``df`` as columns. The struct is computed once, even if a later filter uses a field."""
    field_cols = F.inline(F.array(struct_col))
    return df.drop(*df.select(field_cols).columns).select("*", field_cols)
