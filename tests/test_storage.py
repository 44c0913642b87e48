"""Tests for file I/O, versioned tables, checksums and job output layouts."""

import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from orgweave.model import MASTER_SCHEMA, RECORD_SCHEMA
from orgweave.plans.building.records import quarantine_incomplete
from orgweave.plans.intake.deliveries import (
    parse_lines,
    write_parsed,
    write_validated,
    validate,
)
from orgweave.plans.intake.landing import (
    ChecksumMismatch,
    compute_checksums,
    load_checksums,
    verify_checksums,
)
from orgweave.plans.publishing.by_state import publish_by_state
from orgweave.runtime import (
    CHECKPOINT_SETTING,
    checkpoint,
    get_shared_folder,
    create_local_df,
)
from orgweave.sources import versioned
from orgweave.sources.files import read_records, write_records
from orgweave.sources.source_files import SourceFiles, source_schema
from orgweave.sources.versioned import VersionedTable
from tests.odd_tables import odd_tables
from tests.support import assert_same_rows

# Synthetic test data: all short combinations of characters that need special handling in CSV.
EDGE_CASE_STRINGS = [
    None,
    *(
        "".join(chars)
        for size in range(5)
        for chars in product('a ,"\\\n\r\t#\0\ufeff', repeat=size)
    ),
]


def test_source_files_round_trip_special_characters(spark, tmp_path):
    rows = [(text, None, text, text) for text in EDGE_CASE_STRINGS]
    files = SourceFiles.export(
        [create_local_df(spark, rows, source_schema(1))], str(tmp_path)
    )
    assert_same_rows(
        files.read(spark), [(*(text or None for text in row), 1) for row in rows]
    )


def test_csv_round_trip_preserves_values_except_for_trimming(spark, tmp_path):
    schema = "one string, other string"
    write_records(
        create_local_df(spark, zip(EDGE_CASE_STRINGS, EDGE_CASE_STRINGS), schema),
        f"{tmp_path}/out",
    )
    trimmed = [(text or "").strip(" \n\r\t\0") or None for text in EDGE_CASE_STRINGS]
    assert_same_rows(
        read_records(spark, f"{tmp_path}/out", schema), zip(trimmed, trimmed)
    )


def test_csv_append_creates_folder_and_writes_header_per_file(spark, odd, tmp_path):
    for _ in range(2):
        write_records(
            odd.master().repartition(2), (tmp_path / "out").as_uri(), "csv", "append"
        )
    assert [file.read_text()[:10] for file in (tmp_path / "out").glob("*.csv")] == [
        "id,entity,"
    ] * 4
    assert (
        read_records(spark, f"{tmp_path}/out", MASTER_SCHEMA).count()
        == 2 * odd.master().count()
    )


@pytest.mark.parametrize("arguments", [("json", "overwrite"), ("csv", "ignore")])
def test_rejects_unsupported_format_or_mode_before_writing(odd, tmp_path, arguments):
    with pytest.raises(ValueError, match="Unsupported"):
        write_records(odd.master(), f"{tmp_path}/out", *arguments)
    assert not (tmp_path / "out").exists()


def test_commits_are_atomic_retryable_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_EVERY", 3)
    table = VersionedTable(spark, str(tmp_path), "key int, value string", ["key"])
    assert table.latest_version() is None and table.read().isEmpty()

    table.create(create_local_df(spark, [(1, "a"), (2, "a")], table.schema))
    for version, row in [
        (1, (2, "b")),
        (2, (9, "lost")),
        (2, (3, "c")),
        (3, (2, "d")),
        (4, (2, "e")),
    ]:
        table.commit(create_local_df(spark, [row], table.schema), version)
    uncommitted_writer = create_local_df(spark, [(1, "half")], table.schema).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{tmp_path}/version=5")

    assert (tmp_path / "snapshot=2").exists()
    assert_same_rows(table.read(), [(1, "a"), (2, "e"), (3, "c")])
    assert_same_rows(table.read(1), [(1, "a"), (2, "b")])


def test_small_commits_are_compacted_without_rewriting_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_EVERY", 2)
    table = VersionedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    table.create(spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    for version in range(1, 7):
        table.commit(
            create_local_df(spark, [(version % 4, version)], table.schema), version
        )
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "snapshot=0",
        "digest=5",
        "version=6",
    }
    assert_same_rows(table.read().filter("key < 4"), [(0, 4), (1, 5), (2, 6), (3, 3)])
    assert table.read().count() == 20_000


def test_checksums_match_crc32_reference(spark, odd_dir):
    buckets = defaultdict(list)
    for source in (1, 2):
        for row in odd_tables()[f"org_file{source}"]:
            row_hash = zlib.crc32(
                "\x1f".join("\x1e" if text is None else text for text in row).encode()
            )
            buckets[source, row_hash % 256].append(row_hash)
    assert_same_rows(
        load_checksums(spark, odd_dir),
        [(*key, len(hashes), sum(hashes)) for key, hashes in buckets.items()],
    )


def test_checksum_mismatch_reports_affected_bucket(spark, odd):
    sources_df = odd.sources()
    modified_df = sources_df.union(
        create_local_df(spark, [("A", "B", "C", "D", 2)], RECORD_SCHEMA)
    )
    with pytest.raises(
        ChecksumMismatch, match=rf"\[\(2, {zlib.crc32(b'A\x1fB\x1fC\x1fD') % 256}\)\]"
    ):
        verify_checksums(modified_df, compute_checksums(sources_df))


def test_malformed_lines_are_quarantined_with_raw_text(spark, odd, tmp_path):
    parsed_df = parse_lines(odd.read("csv_lines"))
    write_parsed(parsed_df, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/outcome=quarantined"),
        parsed_df.filter("status != 'ok'"),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/outcome=accepted").count()
        == parsed_df.filter("status = 'ok'").count()
    )


def test_validated_records_are_partitioned_by_outcome(spark, odd, tmp_path):
    validated_df = write_validated(
        validate(odd.sources(), odd.read("zip_directory")), str(tmp_path)
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/outcome=accepted"),
        validated_df.filter("verdict = 'ok'"),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/outcome=quarantined"),
        validated_df.filter("verdict != 'ok'"),
    )


def test_incomplete_records_are_partitioned_by_null_column(spark, odd, tmp_path):
    quarantined_df = quarantine_incomplete(odd.sources(), odd.rules(), str(tmp_path))
    expected_df = quarantined_df.filter("null_column = 'city'").drop("null_column")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/null_column=city"), expected_df)


def test_publish_overwrites_bucketed_table_and_supports_partition_pruning(
    spark, odd, tmp_path
):
    for master_df in (odd.master(), odd.master().filter("zipcode != '00777'")):
        published_df = publish_by_state(
            master_df,
            odd.read("zip_directory"),
            "published",
            f"{tmp_path}/table",
            buckets=3,
        )
    assert_same_rows(published_df.drop("state_code"), master_df)
    assert {
        column.name
        for column in spark.catalog.listColumns("published")
        if column.isBucket
    } == {"city", "zipcode"}

    # Corrupt another partition's files so the read fails unless that partition is pruned.
    for file in tmp_path.glob("table/state_code=UNKNOWN/*.parquet"):
        file.write_bytes(b"made-up damage")
    single_state_df = published_df.filter("state_code = 'QB'").drop("state_code")
    assert_same_rows(single_state_df, master_df.filter("zipcode IN ('12345', '50232')"))


def test_checkpoint_writes_to_configured_folder(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints


def test_cluster_requires_shared_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
