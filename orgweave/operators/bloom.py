"""A distributed Bloom filter, stored as a table so it can scale beyond a single machine.

Each key sets a few bits in one 64-bit word. The filter is built with an aggregation and probed with
an equi-join on the word index. Only integers are stored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.operators.skew import skew_safe_join

BLOOM_SCHEMA = "word_no bigint, bits bigint, word_count bigint"

# About 21 bits of storage per key, giving a false positive rate of roughly 0.2%.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 7


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the ``keys`` columns of ``df``, sized by its row count."""
    word_count = df.count() // _KEYS_PER_WORD + 1
    return (
        df.groupBy(_word_index(keys, word_count))
        .agg(F.bit_or(_bit_mask(keys)).alias("bits"))
        .withColumn("word_count", F.lit(word_count).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is false only if the row's ``keys`` are definitely not in the filter."""
    first_row = bloom_filter.first()
    word_count = first_row.word_count if first_row else 1
    probe_df = df.select(
        "*", _word_index(keys, word_count), _bit_mask(keys).alias("wanted")
    )
    joined_df = skew_safe_join(probe_df, bloom_filter, ["word_no"], "left")
    return joined_df.selectExpr(
        *df.columns, f"(bits & wanted) <=> wanted AS {output_col}"
    )


def _word_index(keys: Sequence[str], word_count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(word_count)).alias("word_no")


def _bit_mask(keys: Sequence[str]) -> Column:
    """Build the key's bit mask, using 6-bit chunks of a second hash as bit positions within the word."""
    second_hash = f"xxhash64('bits', {', '.join(keys)})"
    bit_exprs = [
        f"shiftleft(1L, cast(shiftright({second_hash}, {6 * i}) & 63 AS int))"
        for i in range(_BITS_PER_KEY)
    ]
    return F.expr(" | ".join(bit_exprs))
