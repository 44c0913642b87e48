"""Small test cases with manually calculated expected results. All records are synthetic."""

from datetime import timedelta

import pytest

from orgweave.catalog import get_all_jobs
from orgweave.sources.tables import SCHEMAS
from tests.odd_tables import CONFIGURATION, START
from tests.support import assert_same_rows, write_tables

HERE = ("1 OAK ROAD", "X", "00001")
THERE = ("2 ELM ROAD", "X", "00001")
DAYS = [START + timedelta(days=day) for day in range(4)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, **tables: list[tuple]):
        return get_all_jobs()[job_name](
            spark,
            write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | CONFIGURATION | tables),
        )

    return run_job


def test_verdict_agreement(run):
    verdicts = [
        (1, 2, "ada", True),
        (2, 1, "bea", True),
        (1, 2, "cem", False),
        (3, 4, "ada", False),
    ]
    verdicts += [
        (3, 4, "cem", True),
        (3, 4, "cem", False),
        (5, 6, "bea", True),
        (5, 6, "ada", None),
    ]
    reviews = [
        (review_id, *verdict[:3], START, verdict[3])
        for review_id, verdict in enumerate(verdicts)
    ]
    expected = [
        ("ada", 2, 1, 1, 0, 1.0),
        ("bea", 2, 2, 0, 0, None),
        ("cem", 2, 0, 1, 1, 0.5),
    ]
    assert_same_rows(run("verdict_agreement", pair_reviews=reviews), expected)


def test_cluster_quality(run):
    names = ["ALDER DENTAL", "ALDER DENTALS", "ALDER RENTALS", "QUILL", "ZINC"]
    master = [(record_id, name, *HERE, 1, 1) for record_id, name in enumerate(names)]
    labelled_pairs = [
        (0, 1, True),
        (1, 2, False),
        (0, 3, True),
        (0, 4, True),
        (3, 4, False),
    ]
    reviews = [
        (review_id, *pair, "ada", START, is_match)
        for review_id, (*pair, is_match) in enumerate(labelled_pairs)
    ]
    expected = [(1, 1, 0, 0, 0, None, None), (2, 4, 1, 1, 2, 1 / 2, 1 / 3)]
    assert_same_rows(
        run("cluster_quality", master_records=master, pair_reviews=reviews), expected
    )


def test_repair_postal_fields(run):
    city_zips = [
        ("Elmford", "777"),
        ("St. Oda", "12345"),
        *[("50232", "Delmix")] * 2,
        ("Elmford", "777.0"),
    ]
    city_zips += [("Elmfrod", "777"), ("Nowhere", "777")]
    expected = [
        ("50232", "Delmix", 2, "swapped", "DELMIX", "50232"),
        ("Elmford", "777.0", 1, "leading_digits", "ELMFORD", "00777"),
        ("Elmfrod", "777", 1, "city_typo", "ELMFORD", "00777"),
        ("Nowhere", "777", 1, "none", None, None),
    ]
    assert_same_rows(
        run(
            "repair_postal_fields",
            org_file1=[("A", "B", *city_zip) for city_zip in city_zips],
        ),
        expected,
    )


def test_resolve_sources(run):
    source1_rows = [
        *[("Alder Dental", "1 Oak Rd", "x", "1")] * 2,
        ("Quill", *HERE),
        ("nan", *HERE),
    ]
    source2_rows = [
        ("Alder Dental Care LLC", *HERE),
        ("ALDER DENTAL", "1 OAK ROAD WEST", "X", "00001"),
    ]
    expected = [
        ("ALDER DENTAL CARE", "1 OAK ROAD WEST", "X", "00001", 3, 4),
        ("QUILL", *HERE, 1, 1),
    ]
    assert_same_rows(
        run("resolve_sources", org_file1=source1_rows, org_file2=source2_rows).drop(
            "cluster_id"
        ),
        expected,
    )


def test_master_history(run):
    events = [
        ("fix", 1, "B"),
        ("fix", 0, "A"),
        ("close", 2, None),
        ("reopen", 2, None),
        ("close", 3, None),
    ]
    edits = [
        (i, 1, kind, DAYS[day], name, None, None, None, None)
        for i, (kind, day, name) in enumerate(events)
    ]
    master = [(1, "A", *HERE, 1, 1), (2, "Z", *HERE, 1, 1)]
    expected = [
        (1, 1, "A", *HERE, False, None, DAYS[1]),
        (1, 2, "B", *HERE, False, DAYS[1], DAYS[3]),
        (1, 3, "B", *HERE, True, DAYS[3], None),
        (2, 1, "Z", *HERE, False, None, None),
    ]
    assert_same_rows(
        run("master_history", master_records=master, master_edits=edits * 2), expected
    )


def test_link_sources(run):
    rows = [
        ("ABCDE", HERE, 1),
        ("ABCDX", HERE, 1),
        ("ABCDE", HERE, 2),
        ("ABCDE", HERE, 2),
        ("ABCDE", HERE, 3),
    ]
    rows += [("ABCDE", THERE, 1), ("ABCDY", THERE, 2), ("", THERE, 2)]
    master = [
        (record_id, name, *address, source, 1)
        for record_id, (name, address, source) in enumerate(rows)
    ]
    expected = [(0, 2, 100), (1, None, None), (None, 3, None), (5, 6, 80)]
    assert_same_rows(run("link_sources", master_records=master), expected)


def test_parse_deliveries(run):
    cases = {
        '"a, \\"b\\"", c ,nan,007': ('a, "b"', " c ", None, "007", "ok"),
        'a"b,c': ('a"b', "c", None, None, "short"),
        "a,b,c,d,": ("a", "b", "c", "d", "long"),
        '"a"x,b,c,d': (None, None, None, None, "bad_quote"),
        "name2,address2,city2,zip2": ("name2", "address2", "city2", "zip2", "header"),
    }
    lines = [
        (9, line_no, 2, line)
        for line_no, line in enumerate(["any header", "  ", *cases], 1)
    ]
    expected = [
        (9, line_no, 2, *fields) for line_no, fields in enumerate(cases.values(), 3)
    ]
    assert_same_rows(run("parse_deliveries", csv_lines=lines), expected)
