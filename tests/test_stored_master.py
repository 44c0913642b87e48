"""Tests that loads and edits to a stored master are atomic and idempotent."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orgweave.functions.us_rules import build_us_rules
from orgweave.model import (
    INCOMING_RECORD_SCHEMA,
    MASTER_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
)
from orgweave.plans.loading.incremental import load, route_and_write_feed
from orgweave.plans.loading.learned import load_by_confidence
from orgweave.plans.loading.reconciliation import load_repairs
from orgweave.plans.stewardship.edits import apply_edits
from orgweave.plans.stewardship.folding import (
    apply_edits_and_merges,
    consolidate_master,
    restandardize,
)
from orgweave.runtime import create_local_df
from orgweave.sources.master_store import MasterStore
from orgweave.sources.versioned import VersionedTable
from orgweave.streaming.master import upsert_feed
from tests.support import (
    SimulatedCrash,
    assert_matches_reference_sql,
    assert_same_rows,
    run_sql,
    specification,
    stop_at,
)


@pytest.fixture
def store(odd, tmp_path) -> MasterStore:
    return MasterStore.copy_of(odd.master(), str(tmp_path))


def ids_with_decision(decision: str, data_dir: str):
    return run_sql(
        f"SELECT record_id FROM ({specification('route_incoming')}) WHERE decision = '{decision}'",
        data_dir,
    )


def test_load_is_atomic_and_idempotent(spark, odd, odd_dir, store):
    with stop_at(VersionedTable, "commit", call=3), pytest.raises(SimulatedCrash):
        load(store, odd.feed(), odd.rules())
    assert_same_rows(store.read().drop("old_id"), odd.master())

    load(store, odd.feed(), odd.rules())
    loaded_rows = store.read().collect()
    load(store, odd.feed(), odd.rules())

    assert_same_rows(store.read(), loaded_rows)
    assert_matches_reference_sql(store.read(), "incremental_load", odd_dir)
    quarantined_df = spark.read.parquet(f"{store.folder}/quarantine").select(
        "record_id"
    )
    assert_same_rows(quarantined_df, ids_with_decision("incomplete", odd_dir))


def test_failed_load_is_applied_on_retry_after_intervening_edits(odd, odd_dir, store):
    with stop_at(VersionedTable, "commit", call=2), pytest.raises(SimulatedCrash):
        load(store, odd.feed(), odd.rules())
    apply_edits(store, odd.read("master_edits").filter("edit_kind = 'reopen'"))
    load(store, odd.feed(), odd.rules())
    assert_matches_reference_sql(store.read(), "incremental_load", odd_dir)


def test_streaming_upsert_rejects_externally_modified_master(odd, store):
    apply_edits(store, odd.read("master_edits"))
    with pytest.raises(
        StreamingQueryException, match="something other than this stream"
    ):
        upsert_feed(odd.feed_stream(), store, odd.rules()).catch_up()


def test_handles_late_and_duplicate_edits(spark, odd, odd_dir, store):
    edits_df = odd.read("master_edits")
    for batch_df in (edits_df.filter("edit_id % 2 = 0"), edits_df, edits_df):
        apply_edits(store, batch_df)
    assert_matches_reference_sql(
        store.read().drop("old_id"), "apply_master_edits", odd_dir
    )
    unmatched_df = spark.read.parquet(f"{store.folder}/unknown_edits").select(
        edits_df.columns
    )
    assert_same_rows(unmatched_df, edits_df.filter("master_id = 404").distinct())


def test_load_fails_on_uninitialized_store(spark, odd, tmp_path):
    with pytest.raises(FileNotFoundError):
        load(MasterStore(spark, str(tmp_path)), odd.feed(), odd.rules())


def test_routed_records_are_partitioned_by_decision(spark, odd, odd_dir, tmp_path):
    route_and_write_feed(odd.feed(), odd.master(), odd.rules(), str(tmp_path))
    for decision in ("known", "similar", "new", "incomplete"):
        partition_df = spark.read.parquet(f"{tmp_path}/decision={decision}")
        assert_same_rows(
            partition_df.select("record_id"), ids_with_decision(decision, odd_dir)
        )


def test_consolidation_is_atomic_and_handles_late_merges(spark, odd, odd_dir, store):
    edits_df = odd.read("master_edits")
    with stop_at(VersionedTable, "commit", call=4), pytest.raises(SimulatedCrash):
        apply_edits_and_merges(store, edits_df.filter("edit_id < 20"))
    assert_same_rows(store.read().drop("old_id"), odd.master())

    apply_edits_and_merges(store, edits_df.filter("edit_id % 2 = 0"))
    assert_matches_reference_sql(
        consolidate_master(spark, odd_dir, store.folder), "consolidate_master", odd_dir
    )
    redirects_query = f"SELECT id, final_id FROM ({specification('resolve_merge_chains')}) WHERE id <> final_id"
    assert_same_rows(store.redirects.read().dropna(), run_sql(redirects_query, odd_dir))
    reasons = {row.reason for row in store.ignored_edits.read().collect()}
    assert reasons == {
        "unknown_master_id",
        "unknown_kind",
        "merge_into_itself",
        "unknown_into_id",
    }


def test_restandardize_merges_duplicates_and_is_idempotent(spark, tmp_path):
    records = [
        ("A CO LTD CORP CORP", "1 OAK RD"),
        ("ZINC LLC", "2 ELM ST"),
        ("ZINC", "2 ELM STREET"),
        ("Zinc LLC", None),
    ]
    master_df = create_local_df(
        spark,
        [(i, *record, "X", "1", 1, i) for i, record in enumerate(records, 1)],
        MASTER_SCHEMA,
    )
    store = MasterStore.copy_of(master_df, str(tmp_path))
    for _ in range(2):
        restandardize(store, build_us_rules())
    expected = [
        (1, "A CO LTD CORP", "1 OAK ROAD", 1),
        (2, "ZINC", "2 ELM STREET", 5),
        (4, "Zinc LLC", None, 4),
    ]
    assert_same_rows(
        store.read().select("id", "entity", "address", "count_occurrences"), expected
    )
    assert_same_rows(store.redirects.read(), [(3, 2)])
    assert_same_rows(
        store.rewrites.read().select("old_entity", "old_address"), records[:2]
    )


def test_repairs_are_logged_and_unrepaired_records_are_stored_with_reason(
    spark, tmp_path
):
    master_rows = [
        (5, "ACME", "1 A", "X", "00001", 1, 1),
        (6, "ZINC", "1 A", "X", "00001", 1, 1),
    ]
    store = MasterStore.copy_of(
        create_local_df(spark, master_rows, MASTER_SCHEMA), str(tmp_path)
    )
    records = [("acme", None, "x", "1", source) for source in (1, 1, 2)]
    records += [
        (None, "1 A", "X", "1", 1),
        ("NEW", "1 A", None, "1", 1),
        (None, None, "X", "1", 1),
    ]
    load_repairs(
        store, create_local_df(spark, records, RECORD_SCHEMA), build_us_rules()
    )
    assert_same_rows(
        store.read().select("id", "file_name", "count_occurrences"),
        [(5, 1, 3), (6, 1, 1), (7, 2, 1)],
    )
    assert_same_rows(
        store.repairs.read().drop(*RECORD_COLUMNS),
        [("address", 5), ("address", 5), ("address", 7)],
    )
    assert_same_rows(
        store.unrepaired.read().select("reason"),
        zip(["ambiguous", "no_match", "several_nulls"]),
    )


def test_load_by_confidence_routes_to_merge_review_insert_or_quarantine(
    spark, tmp_path
):
    class NameScoreMatcher:
        def score(self, pairs_df):
            return pairs_df.withColumn("probability", F.col("features")[0] / 100)

    name = "ALDER DENTAL"
    location = ("1 OAK ROAD", "X", "00001")
    master_df = create_local_df(
        spark,
        [(master_id, name, *location, 1, 1) for master_id in (5, 6)],
        MASTER_SCHEMA,
    )
    store = MasterStore.copy_of(master_df, str(tmp_path))
    records = [
        (name, *location),
        (name, "1 OAC ROAD", "Y", "1"),
        (f"{name} LAB SERVICE", *location),
        (None, *location),
    ]
    records += [("QUILL", *location)] * 2
    feed_df = create_local_df(
        spark,
        [(i, *record, 2) for i, record in enumerate(records)] * 2,
        INCOMING_RECORD_SCHEMA,
    )
    load_by_confidence(store, feed_df, build_us_rules(), NameScoreMatcher())

    scored = [(0, 1.0, "merge"), (1, 1.0, "merge"), (2, 0.67, "review")]
    expected = [
        (record_id, master_id, *outcome)
        for record_id, *outcome in scored
        for master_id in (5, 6)
    ]
    assert_same_rows(
        store.matches.read(),
        [*expected, (4, None, None, "insert"), (5, None, None, "insert")],
    )
    counts_df = store.read().select("id", "entity", "count_occurrences")
    assert_same_rows(counts_df, [(5, name, 3), (6, name, 1), (7, "QUILL", 2)])
    assert_same_rows(
        store.review.read().select("record_id", "master_id"), [(2, 5), (2, 6)]
    )
    assert_same_rows(store.quarantine.read().select("record_id"), [(3,)])
