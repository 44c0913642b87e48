"""Tests for materialization, recomputation and edge-case handling when exporting the four batches."""

import pytest

from orgweave.model import RECORD_COLUMNS, RECORD_SCHEMA, STAGE_SCHEMA
from orgweave.plans.building import master
from orgweave.plans.building.master import (
    export_batches,
    master_build,
    select_batches,
    write_batches,
)
from orgweave.runtime import create_local_df
from orgweave.sources.files import read_records
from tests.support import assert_same_rows
from tests.traffic import collect_operator_metrics, tables_stored_by

# Synthetic records: (cleaned name, cleaned address, source, expected batch numbers).
STAGE_RECORDS = [
    ("SOLO ", "1 ELM", 1, [1]),
    ("SOLO", "1 ELM", 2, [1]),
    ("TWICE", "2 ELM", 1, [2]),
    ("TWICE", "2 ELM", 1, []),
    ("TWICE ", "2 ELM", 1, [2]),
    ("TWICE ", "2 ELM", 1, []),
    ("LEFT OVER", "2 ELM", 1, []),
    ("ABC", "3 ELM", 1, [3, 4]),
    ("TWICE", "3 ELM", 1, [3, 4]),
    ("ZZZ", "3 ELM", 1, []),
    ("ABC", "4 ELM", 1, [1]),
    (None, "4 ELM", 1, []),
    ("ZZZ", None, 1, []),
    ("", "", 1, [1]),
]


def create_stage_df(spark, records):
    rows = [
        (name, name, address, address, "X", "00042", source)
        for name, address, source, _ in records
    ]
    return create_local_df(spark, rows, STAGE_SCHEMA)


def test_reading_exported_rows_does_not_rerun_matcher(spark, odd_dir, tmp_path):
    batches_df = export_batches(spark, odd_dir, str(tmp_path))
    assert not collect_operator_metrics(
        batches_df, "ArrowEvalPython", "pythonNumRowsReceived"
    )
    assert not collect_operator_metrics(batches_df, "Exchange", "shuffleRecordsWritten")
    assert (
        sum(collect_operator_metrics(batches_df, "Scan parquet ", "numOutputRows"))
        == batches_df.count()
    )


def test_master_build_materializes_only_shared_ranking(spark, odd_dir, tmp_path):
    with tables_stored_by(master) as materialized_dfs:
        master_build(spark, odd_dir, str(tmp_path))
    [ranking_df] = materialized_dfs
    assert_same_rows(ranking_df.select("batch_no").distinct(), [(1,), (3,)])


def test_batch_filter_does_not_scan_rows_of_other_batches(spark):
    batches_df = select_batches(create_stage_df(spark, STAGE_RECORDS), reread=False)
    for batch_no, rows_per_scan in {1: [4], 2: [], 3: [3], 4: []}.items():
        assert (
            collect_operator_metrics(
                batches_df.filter(f"batch_no = {batch_no}"),
                "Scan parquet ",
                "numOutputRows",
            )
            == rows_per_scan
        )


@pytest.mark.parametrize("reread", [True, False])
@pytest.mark.parametrize(
    "filed",
    [STAGE_RECORDS, STAGE_RECORDS[:2], []],
    ids=["odd", "only_singles", "empty"],
)
def test_routes_null_empty_and_duplicate_rows_to_expected_batches(
    spark, tmp_path, filed, reread
):
    expected = [
        (batch_no, name.strip() or None, address or None, "X", "00042", source)
        for name, address, source, batch_numbers in filed
        for batch_no in batch_numbers
    ]
    batches_df = write_batches(
        create_stage_df(spark, filed), f"{tmp_path}/batches", reread=reread
    )
    assert batches_df.columns == ["batch_no", *RECORD_COLUMNS]
    assert_same_rows(batches_df, expected)
    assert_same_rows(
        read_records(spark, f"{tmp_path}/batches", RECORD_SCHEMA),
        [row[1:] for row in expected],
    )
