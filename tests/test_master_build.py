"""End-to-end tests for building the master from CSV files, including the CLI and crash recovery."""

import csv

import pytest

from orgweave.cli import main
from orgweave.functions.us_rules import build_us_rules
from orgweave.model import MASTER_SCHEMA, RECORD_SCHEMA
from orgweave.plans.building import master
from orgweave.plans.building.master import (
    BuildPaths,
    build_master,
    write_batches,
    store_stage,
)
from orgweave.sources.files import read_records
from orgweave.sources.source_files import SourceFiles
from tests.support import SimulatedCrash, assert_same_rows, stop_at

# Maps each address to (names in source 1, names in source 2, names expected in the master).
CASES_BY_ADDRESS = {
    "1 SIMILAR": (
        ["Joe's Pizza Restaurant", "JOES PIZZA RESTAURANTS Z"],
        [],
        ["JOES PIZZA RESTAURANTS Z"],
    ),
    "2 DIFFERENT": (["ABC", "ZZZ QQ"], [], ["ABC", "ZZZ QQ"]),
    "3 THIRD IS DROPPED": (["A1", "A2", "A3 OTHER"], [], ["A1", "A2"]),
    "4 LEFTOVER IS DROPPED": (["DUP", "dup llc", "LONE"], [], ["DUP"]),
    "5 MIXED SOURCES": (["AAA", "CCC"], ["BBB", "DDD"], []),
    "6 LATER BEATS LONGER": (
        ["LONG NAME AAAAAAAA", "LONG NAME AAAB"],
        [],
        ["LONG NAME AAAB"],
    ),
    "7 TRIMMED AT THE END": (["Solo, Inc."], [], ["SOLO"]),
    "8 MISSING NAME": (["nan"], [], []),
    "9 EMPTIED NAME": (["###"], [], [None]),
}
EXPECTED_MASTER_ROWS = [
    (name, address, "X", "00042", 1, 1)
    for address, (*_, names) in CASES_BY_ADDRESS.items()
    for name in names
]


@pytest.fixture
def sources(tmp_path) -> list[str]:
    paths = [str(tmp_path / "one.csv"), str(tmp_path / "two.csv")]
    for i, path in enumerate(paths):
        rows = [
            (name, address, "x", "42")
            for address, name_lists in CASES_BY_ADDRESS.items()
            for name in name_lists[i]
        ]
        with open(path, "w", newline="") as file:
            csv.writer(file).writerows([("any", "header", "will", "do"), *rows])
    return paths


def test_cli_builds_master(spark, sources, tmp_path):
    main(
        [
            "build",
            *sources,
            *(
                f"--{output}={tmp_path}/{output}"
                for output in ("stage", "batches", "master")
            ),
        ]
    )
    master_df = read_records(spark, f"{tmp_path}/master", MASTER_SCHEMA)
    assert_same_rows(master_df.drop("id"), EXPECTED_MASTER_ROWS)
    assert master_df.select("id").filter("id > 0").distinct().count() == len(
        EXPECTED_MASTER_ROWS
    )


@pytest.mark.parametrize(
    ("option", "names"),
    [
        ("--keep=longer", ["LONG NAME AAAAAAAA"]),
        ("--threshold=90", ["LONG NAME AAAAAAAA", "LONG NAME AAAB"]),
    ],
)
def test_cli_build_applies_keep_and_threshold_options(
    spark, sources, tmp_path, option, names
):
    main(
        [
            "build",
            *sources,
            option,
            *(
                f"--{output}={tmp_path}/{output}"
                for output in ("stage", "batches", "master")
            ),
        ]
    )
    master_df = read_records(spark, f"{tmp_path}/master", MASTER_SCHEMA)
    assert_same_rows(
        master_df.filter("address = '6 LATER BEATS LONGER'").select("entity"),
        zip(names),
    )


def test_restart_after_crash_does_not_duplicate_batches(spark, sources, tmp_path):
    paths = BuildPaths(f"{tmp_path}/stage", f"{tmp_path}/batches", f"{tmp_path}/master")
    with stop_at(master, "write_records", call=4), pytest.raises(SimulatedCrash):
        build_master(spark, SourceFiles(sources), build_us_rules(), paths)
    assert_same_rows(
        build_master(spark, SourceFiles(sources), build_us_rules(), paths).drop("id"),
        EXPECTED_MASTER_ROWS,
    )


@pytest.mark.parametrize(
    "outputs", [(".", "../b", "../c"), ("a", "b", "b/"), ("a/b", "a", "c")]
)
def test_rejects_output_paths_that_overwrite_inputs_or_other_outputs(
    spark, sources, tmp_path, outputs
):
    with pytest.raises(ValueError, match="holds an input or another output"):
        build_master(
            spark,
            SourceFiles(sources),
            build_us_rules(),
            BuildPaths(*(f"{tmp_path}/{out}" for out in outputs)),
        )


def test_written_batches_match_returned_rows(spark, odd, tmp_path):
    batches_df = write_batches(
        store_stage(odd.sources(), odd.rules(), f"{tmp_path}/stage"),
        f"{tmp_path}/batches",
    )
    assert_same_rows(
        read_records(spark, f"{tmp_path}/batches", RECORD_SCHEMA),
        batches_df.drop("batch_no"),
    )


def test_export_reuses_staged_records(spark, odd_dir):
    master.stage_records(spark, odd_dir)
    with stop_at(master, "store_stage"):
        assert not master.export_batches(spark, odd_dir).isEmpty()


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert "master_build" in capsys.readouterr().out
    main(["run", "profile_columns", odd_dir, "--output", f"{tmp_path}/profile"])
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 8
