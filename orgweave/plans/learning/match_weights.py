"""Unsupervised match probabilities from the Fellegi-Sunter model, fitted by expectation-maximisation."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.text import after_first_word, first_word, last_word
from orgweave.operators.cleaning import filter_non_empty_records
from orgweave.operators.columns import pair_count
from orgweave.runtime import create_local_df
from orgweave.sources.tables import Tables

PARTS = {
    "name_start": (first_word, "entity"),
    "name_end": (last_word, "entity"),
    "house": (first_word, "address"),
    "street": (after_first_word, "address"),
}

ITERATIONS = 25
INITIAL_MATCH_PRIOR = 0.1
INITIAL_M_PROBABILITY = 0.9
INITIAL_U_PROBABILITY = 0.1
PARAMETER_RANGE = (0.001, 0.999)

AgreementPattern = tuple[bool, ...]


def count_patterns(master: DataFrame) -> dict[AgreementPattern, int]:
    """Count the row pairs sharing a zip code for each exact agreement pattern over `PARTS`.

    Pairs are never materialised. Group sizes give the number that agree on at least the given parts, and
    subtracting those that agree on more leaves the exact counts. At most 16 counts are collected to the driver.
    """
    parts = filter_non_empty_records(master).select(
        "zipcode",
        *[extract(field).alias(name) for name, (extract, field) in PARTS.items()],
    )
    patterns = list(product((True, False), repeat=len(PARTS)))
    grouping_sets = [
        ["zipcode", *(name for name, agrees in zip(PARTS, pattern) if agrees)]
        for pattern in patterns
    ]
    # With this ordering, a pattern's index equals its grouping_id.
    group_sizes = parts.groupingSets(grouping_sets, "zipcode", *PARTS).agg(
        F.grouping_id().alias("at"), F.count("*").alias("size")
    )
    inclusive_counts = dict(
        group_sizes.groupBy("at").agg(F.sum(pair_count("size"))).collect()
    )

    exact_counts = {}
    for grouping_id, pattern in enumerate(patterns):
        superset_count = sum(
            count
            for other, count in exact_counts.items()
            if all(np.greater_equal(other, pattern))
        )
        exact_counts[pattern] = inclusive_counts.get(grouping_id, 0) - superset_count
    return {pattern: count for pattern, count in exact_counts.items() if count}


def fit_probabilities(pattern_counts: dict[AgreementPattern, int]) -> list[float]:
    """Estimate each pattern's match probability, assuming parts agree independently given match status."""
    if not pattern_counts:
        return []
    patterns = np.array(list(pattern_counts))
    counts = np.array(list(pattern_counts.values()), dtype=float)

    def e_step(match_prior, m_probs, u_probs) -> np.ndarray:
        joint_match = match_prior * np.where(patterns, m_probs, 1 - m_probs).prod(
            axis=1
        )
        joint_non_match = (1 - match_prior) * np.where(
            patterns, u_probs, 1 - u_probs
        ).prod(axis=1)
        return np.stack([joint_match, joint_non_match]) / (
            joint_match + joint_non_match
        )

    posteriors = e_step(
        INITIAL_MATCH_PRIOR, INITIAL_M_PROBABILITY, INITIAL_U_PROBABILITY
    )
    for _ in range(ITERATIONS):
        matches, non_matches = posteriors * counts
        parameters = (
            matches.sum() / counts.sum(),
            matches @ patterns / matches.sum(),
            non_matches @ patterns / non_matches.sum(),
        )
        posteriors = e_step(
            *(np.clip(parameter, *PARAMETER_RANGE) for parameter in parameters)
        )
    return posteriors[0].tolist()


@job
def unsupervised_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the match probability of rows sharing a zip code from their name and address agreement pattern."""
    counts = count_patterns(Tables(spark, data_dir).read_spread("master_records"))
    rows = [
        (*pattern, counts[pattern], probability)
        for pattern, probability in zip(counts, fit_probabilities(counts))
    ]
    pattern_schema = ", ".join(f"{name} boolean" for name in PARTS)
    return create_local_df(
        spark, rows, f"{pattern_schema}, pairs bigint, probability double"
    )
