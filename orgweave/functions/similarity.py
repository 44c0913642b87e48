"""String similarity scores from 0 to 100."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


def ratcliff(first: str, second: str) -> int:
    """Compute the Ratcliff-Obershelp similarity as a percentage, rounded half to even.

    Match the longest common substring (the earliest in ``first``, then in ``second``) and repeat
    on either side of it. This tie-breaking makes the score depend on argument order.
    """
    if first == second:
        return 100
    match_count = 0
    # Matches to the right of a matched substring are at most as long as it; those to the left are strictly shorter.
    stack = [(first, second, len(second))]
    while stack:
        a, b, max_size = stack.pop()
        start = size = window_start = 0
        for window_end in range(1, len(a) + 1):
            if a[window_start:window_end] not in b:
                window_start += 1
                continue
            start = window_start
            size = window_end - window_start
            if size == max_size:
                break
        if size:
            match_count += size
            before, _, after = b.partition(a[start : start + size])
            if start and before and size > 1:
                stack.append((a[:start], before, size - 1))
            if after and start + size < len(a):
                stack.append((a[start + size :], after, size))
    return round(100 * (2 * match_count / (len(first) + len(second))))


def unordered_ratcliff(one: str, other: str) -> int:
    """Compute a symmetric `ratcliff` by passing the lexicographically smaller string first."""
    return ratcliff(one, other) if one < other else ratcliff(other, one)


def ratcliff_score(first: Column, second: Column) -> Column:
    """Compute `ratcliff` with an Arrow UDF, returning 0 if either string is null."""

    @F.arrow_udf(IntegerType())
    def ratcliff_batch(first_texts: pa.Array, second_texts: pa.Array) -> pa.Array:
        pairs = zip(first_texts.to_pylist(), second_texts.to_pylist())
        return pa.array(
            [0 if None in pair else ratcliff(*pair) for pair in pairs], pa.int32()
        )

    return ratcliff_batch(first, second)


def unordered_ratcliff_score(one: Column, other: Column) -> Column:
    """Compute a symmetric `ratcliff_score` by passing the lexicographically smaller string first."""
    in_order = one <= other
    return ratcliff_score(
        F.when(in_order, one).otherwise(other), F.when(in_order, other).otherwise(one)
    )


def levenshtein_score(one: Column, other: Column) -> Column:
    """Compute Levenshtein similarity as a percentage of the longer string, rounded down; 0 if either is null."""
    max_length = F.greatest(F.length(one), F.length(other), F.lit(1))
    return F.zeroifnull(
        F.floor(100 * (max_length - F.levenshtein(one, other)) / max_length)
    ).cast("int")
