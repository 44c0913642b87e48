"""Tests that sketches and Bloom filters stay within their error bounds."""

from itertools import combinations

import pytest

from orgweave.plans.loading.screening import approx_known_records, write_bloom_filter
from orgweave.plans.profiling.sketches import (
    AreaSketches,
    approx_distinct_counts,
    approx_source_overlap,
)
from tests.support import as_tuples, assert_same_rows, sample_dir, select_rows

SOURCE_RECORDS_SQL_FILES = ("sources/source_rows.sql", "operators/clean_records.sql")
FEED_RECORDS_SQL_FILES = ("sources/feed_rows.sql", "operators/clean_records.sql")


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else sample_dir(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    query = """
        SELECT coalesce(file_name, 0), coalesce(zipcode[1], 'ALL'),
            count(*), count(DISTINCT entity), count(DISTINCT [address, city, zipcode])
        FROM stored WHERE is_complete GROUP BY CUBE (file_name, zipcode[1])
    """
    exact = sorted(select_rows(data_dir, query, *SOURCE_RECORDS_SQL_FILES))
    for estimate, expected in zip(
        sorted(as_tuples(approx_distinct_counts(spark, data_dir))), exact, strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_incremental_sketches_match_single_load(spark, odd, tmp_path):
    single_load = AreaSketches(spark, f"{tmp_path}/once")
    incremental = AreaSketches(spark, f"{tmp_path}/steps")
    single_load.add(odd.master(), "whole")
    for load_no in (0, 1, 1):
        incremental.add(
            odd.master().filter(f"pmod(id, 2) = {load_no}"), f"half {load_no}"
        )
    assert_same_rows(incremental.estimates(), single_load.estimates())


def test_counts_accumulate_across_loads_into_same_folder(spark, odd_dir, tmp_path):
    def count_records(*args):
        return (
            approx_distinct_counts(spark, *args)
            .filter("file_name = 0 AND zip_area = 'ALL'")
            .first()
            .records
        )

    first = count_records(odd_dir, str(tmp_path))
    second = count_records(sample_dir("sf0.001"))
    assert (
        count_records(sample_dir("sf0.001"), str(tmp_path))
        == count_records(odd_dir, str(tmp_path))
        == first + second
    )


def test_overlap_error_is_within_three_percent_of_union_size(spark, data_dir):
    def get_locations(table: str, *includes: str) -> set:
        rows = select_rows(
            data_dir, f"SELECT DISTINCT address, city, zipcode FROM {table}", *includes
        )
        return set(filter(all, rows))

    locations = {
        "incoming_records": get_locations("stored", *FEED_RECORDS_SQL_FILES),
        "master_records": get_locations("master_records"),
        "org_file1": get_locations(
            "stored WHERE file_name = 1", *SOURCE_RECORDS_SQL_FILES
        ),
        "org_file2": get_locations(
            "stored WHERE file_name = 2", *SOURCE_RECORDS_SQL_FILES
        ),
    }
    estimates = sorted(as_tuples(approx_source_overlap(spark, data_dir)))
    assert [row[:2] for row in estimates] == list(combinations(locations, 2))
    for left, right, *estimated_sizes in estimates:
        union_size = len(locations[left] | locations[right])
        intersection_size = len(locations[left] & locations[right])
        assert estimated_sizes == pytest.approx(
            [union_size, intersection_size], abs=max(3, 0.03 * union_size)
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    query = """
        SELECT record_id, concat_ws('|', entity, address, city, zipcode), count(id) > 0
        FROM stored LEFT JOIN master_records USING (entity, address, city, zipcode) WHERE is_complete GROUP BY ALL
    """
    exact = sorted(select_rows(data_dir, query, *FEED_RECORDS_SQL_FILES))
    actual = sorted(as_tuples(approx_known_records(spark, data_dir)))
    assert [row[0] for row in actual] == [row[0] for row in exact]
    outcomes = {
        (content, is_known, maybe_known)
        for (_, content, is_known), (_, maybe_known) in zip(exact, actual)
    }
    assert all(maybe_known for _, is_known, maybe_known in outcomes if is_known)
    false_positive_flags = [
        maybe_known for _, is_known, maybe_known in outcomes if not is_known
    ]
    assert sum(false_positive_flags) <= len(false_positive_flags) / 100 + 5


def test_stored_bloom_filter_has_only_bigint_columns(spark, odd, tmp_path):
    write_bloom_filter(odd.master(), f"{tmp_path}/summary")
    assert {dtype for _, dtype in spark.read.parquet(f"{tmp_path}/summary").dtypes} == {
        "bigint"
    }
