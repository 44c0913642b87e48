"""Similarity features for record pairs, used as input to a trained matching model."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions.similarity import levenshtein_score, unordered_ratcliff_score
from orgweave.functions.text import after_first_word, first_word, trading_name, words
from orgweave.operators.columns import compute_once

_MISSING = -1.0


def with_features(pairs: DataFrame) -> DataFrame:
    """Add a numeric ``features`` array to pairs that have both records' fields as ``<field>_1`` and ``<field>_2``.

    All features are symmetric and depend only on the text. A feature is -1 if either of its inputs is null.
    """
    parsed = _with_parts(pairs, "entity", {"name": trading_name})
    parsed = _with_parts(parsed, "name", {"lead": first_word, "name_words": _word_set})
    parsed = _with_parts(
        parsed,
        "address",
        {"house": first_word, "street": after_first_word, "address_words": _word_set},
    )
    feature_specs = [
        ("entity", unordered_ratcliff_score),
        ("name", levenshtein_score),
        ("name", _first_word_containment),
        ("lead", levenshtein_score),
        ("name_words", _jaccard),
        ("name_words", _containment),
        ("house", levenshtein_score),
        ("street", levenshtein_score),
        ("address_words", _containment),
        ("city", levenshtein_score),
        ("zipcode", levenshtein_score),
    ]
    return parsed.select(
        *pairs.columns,
        F.array(*[_compare_part(*spec) for spec in feature_specs]).alias("features"),
    )


def _with_parts(
    pairs: DataFrame,
    source_field: str,
    extractors: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    part_columns = {
        f"{part}_{side}": extract(f"{source_field}_{side}")
        for part, extract in extractors.items()
        for side in (1, 2)
    }
    return compute_once(pairs, part_columns)


def _compare_part(part: str, compare: Callable[[Column, Column], Column]) -> Column:
    both_non_null = F.expr(f"{part}_1 IS NOT NULL AND {part}_2 IS NOT NULL")
    return F.when(
        both_non_null, compare(F.col(f"{part}_1"), F.col(f"{part}_2"))
    ).otherwise(_MISSING)


def _word_set(text: str) -> Column:
    return F.array_distinct(words(text))


def _first_word_containment(one: Column, other: Column) -> Column:
    return one.contains(first_word(other)).cast("int") + other.contains(
        first_word(one)
    ).cast("int")


def _jaccard(one: Column, other: Column) -> Column:
    return F.size(F.array_intersect(one, other)) / F.greatest(
        F.size(F.array_union(one, other)), F.lit(1)
    )


def _containment(one: Column, other: Column) -> Column:
    return F.size(F.array_intersect(one, other)) / F.greatest(
        F.least(F.size(one), F.size(other)), F.lit(1)
    )
