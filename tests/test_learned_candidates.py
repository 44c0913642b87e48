"""Tests for candidate generation in the learned load, using synthetic records."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from orgweave.model import FIELDS_SCHEMA
from orgweave.plans.learning.match_model import Matcher
from orgweave.plans.loading import learned
from orgweave.runtime import create_local_df
from tests.support import assert_same_rows
from tests.traffic import tables_stored_by


def get_candidate_rows(spark, incoming_rows, master_rows, matcher):
    return learned.score_candidates(
        create_local_df(spark, incoming_rows, f"record_id bigint, {FIELDS_SCHEMA}"),
        create_local_df(spark, master_rows, f"id bigint, {FIELDS_SCHEMA}"),
        matcher,
    )


def test_low_probability_pairs_on_same_street_are_not_materialized(spark):
    rows = [
        (house_no, "PLUM TACOS", f"{house_no} ELM STREET", "TOWN", "12345")
        for house_no in range(100, 140)
    ]
    same_house_no = (F.col("features")[6] == 100).cast("double")
    matcher = SimpleNamespace(
        score=lambda pairs_df: pairs_df.withColumn("probability", same_house_no)
    )
    with tables_stored_by(learned) as materialized_dfs:
        candidates_df = get_candidate_rows(spark, rows, rows, matcher)
    assert_same_rows(candidates_df, [(*row[1:], row[0], 1.0) for row in rows])
    assert max(df.count() for df in materialized_dfs) == len(rows)


def test_each_candidate_is_returned_once_across_blocking_keys(spark):
    record = (1, "OX MACHINE WORKS", "7 ELM STREET", "TOWN", "12345")
    master_rows = [
        (1, *record[1:]),
        (2, *record[1:]),
        (3, "OX", "7 OAK ROAD", "TOWN", None),
        (4, "OX", "7 OAK ROAD", "TOWN", None),
        (5, "WORKS MACHINE OX", "9 ELM STREET", None, "12345"),
        (6, "OX MACHINE WORKS AND A GREAT MANY OTHER THINGS", *record[2:]),
        (7, "OX MACHNE WORK", "7 ELM STREET", "TOWN", "99999"),
        (8, "OX DINER", *record[2:]),
        (9, "OX MACHINE WORKS", "9 OAK ROAD", "TOWN", "12345"),
    ]
    candidates_df = get_candidate_rows(
        spark, [record, (2, *record[1:])], master_rows, Matcher(None)
    ).select("master_id", "probability")
    assert_same_rows(
        candidates_df, [(1, 1.0), (2, 1.0), *((row_id, 0.5) for row_id in range(3, 8))]
    )
