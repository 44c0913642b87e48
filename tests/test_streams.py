"""Streaming jobs produce the expected results regardless of input batching or when they are interrupted."""

import shutil
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from orgweave.catalog import get_all_jobs
from orgweave.runtime import get_shared_folder
from orgweave.sources.source_files import SourceFiles
from orgweave.sources.tables import SCHEMAS, SOURCE_TABLES
from orgweave.sources.versioned import VersionedTable
from orgweave.streaming.intake import stream_csv_folders
from orgweave.streaming.master import (
    DESTINATIONS,
    stream_route_incoming,
    stream_upsert_master,
)
from orgweave.streaming.sequences import (
    stream_name_changes,
    stream_source_confirmations,
)
from tests.odd_tables import START, odd_tables
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    stop_at,
    write_rows,
    write_tables,
)

FEEDS = ("incoming_records", "master_edits")
FEED_STREAM_JOBS = [
    name
    for name in get_all_jobs()
    if name.startswith("stream_") and name != "stream_csv_folders"
]


def shuffled(rows: list[tuple], parts: int) -> list[list[tuple]]:
    """Split rows round-robin into batches that each span the full time range."""
    return [rows[offset::parts] for offset in range(parts)]


def in_time_order(rows: list[tuple], parts: int) -> list[list[tuple]]:
    """Split rows into chronological batches of a few days each, plus a final batch that arrives days late."""
    sorted_rows = sorted(rows, key=lambda row: row[3])
    late_rows = [sorted_rows.pop(i) for i in range(len(rows) // 3, len(rows) // 2, 2)]
    batch_size = len(sorted_rows) // (parts - 1) + 1
    return [
        *(
            sorted_rows[start : start + batch_size]
            for start in range(0, len(sorted_rows), batch_size)
        ),
        late_rows,
    ]


def generate_incremental_inputs(folder, parts: int, split_fn=shuffled):
    """Write the edge-case tables, appending one batch to each feed before each yield of the input directory."""
    write_tables(
        folder, {name: rows for name, rows in odd_tables().items() if name not in FEEDS}
    )
    for batch_id in range(parts):
        for name in FEEDS:
            rows = split_fn(odd_tables()[name], parts)[batch_id]
            write_rows(
                folder / f"{name}.parquet" / f"{batch_id}.parquet", rows, SCHEMAS[name]
            )
        yield str(folder)


def write_feed_file(folder, *records: tuple[int, int, int, str]) -> str:
    """Add a file of (id, source, hour, name) records to the feed. All records share the same address."""
    write_tables(
        folder, {name: odd_tables()[name] for name in ("rewrite_rules", "brand_rules")}
    )
    address = "1 A", "X", "1"
    rows = [
        (id_, source, None, START + timedelta(hours=hour), name, *address)
        for id_, source, hour, name in records
    ]
    write_rows(
        folder / "incoming_records.parquet" / f"{records[0][0]}.parquet",
        rows,
        SCHEMAS["incoming_records"],
    )
    return str(folder)


def remove_checkpoint_commit(folder, batch_id: int) -> None:
    """Simulate a failure after a micro-batch is written but before it is committed to the checkpoint."""
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        (folder / "progress" / "commits" / filename).unlink()


@pytest.fixture(scope="module", params=[shuffled, in_time_order])
def streamed(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the streaming jobs concurrently over three batches, replaying the second, and return a future per job."""

    def run_job(name: str, folder: Path) -> pa.Table:
        session = spark.newSession()
        for batch_id, data_dir in enumerate(
            generate_incremental_inputs(folder / "in", 3, request.param)
        ):
            result = get_all_jobs()[name](session, data_dir, f"{folder}/out")
            if batch_id == 1:
                remove_checkpoint_commit(folder / "out", batch_id)
        return result.toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in FEED_STREAM_JOBS
        }


def test_much_later_record_preserves_existing_confirmation(spark, tmp_path):
    for records in (
        [(1, 2, 0, "ACME"), (2, 1, 20, "ACME")],
        [(3, 2, 54, "ACME")],
        [(4, 2, 73, "ACME")],
    ):
        result = stream_source_confirmations(
            spark, write_feed_file(tmp_path / "in", *records), f"{tmp_path}/out"
        )
        assert_same_rows(result, [(2, 1, START)])


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (stream_name_changes, [(3, 1), (4, 2)]),
        (stream_source_confirmations, [(1, None), (2, 3), (4, None)]),
    ],
)
def test_micro_batch_prunes_old_partitions_and_cleans_up_temp_tables(
    spark, tmp_path, job, expected
):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    initial_paths = set(shared_dir.iterdir())
    job(spark, write_feed_file(tmp_path / "in", (1, 1, 0, "ACME")), f"{tmp_path}/out")
    # Corrupt the first day's partition so that any attempt to read it fails.
    [old_partition_file] = tmp_path.glob("out/history/day=*/version=*/*.parquet")
    old_partition_file.write_bytes(b"made-up damage")
    for records in ([(2, 1, 500, "ZINC")], [(3, 2, 480, "ZINC"), (4, 1, 900, "ACME")]):
        result = job(
            spark, write_feed_file(tmp_path / "in", *records), f"{tmp_path}/out"
        )
    assert_same_rows(result.select(result.columns[:2]), expected)
    assert set(shared_dir.iterdir()) <= initial_paths


def test_subsequent_micro_batch_reads_master_once(spark, tmp_path, monkeypatch):
    read, versions = VersionedTable.read, []
    monkeypatch.setattr(
        VersionedTable,
        "read",
        lambda table, *args: versions.extend(args[:1]) or read(table, *args),
    )
    for data_dir in generate_incremental_inputs(tmp_path / "in", parts=2):
        stream_upsert_master(spark, data_dir, f"{tmp_path}/out")
    assert versions.count(1) == 1


def test_upsert_preserves_ids_and_is_idempotent_after_mid_batch_failure(
    spark, odd_dir, tmp_path
):
    current_rows = set()
    for data_dir in generate_incremental_inputs(tmp_path / "in", parts=2):
        with stop_at(VersionedTable, "commit", call=2), pytest.raises(
            StreamingQueryException
        ):
            stream_upsert_master(spark, data_dir, f"{tmp_path}/out")
        result = stream_upsert_master(spark, data_dir, f"{tmp_path}/out")
        previous_rows = current_rows
        current_rows = set(result.drop("count_occurrences").collect())
        assert previous_rows < current_rows
    assert_matches_reference_sql(result, "stream_upsert_master", odd_dir)


def test_routing_writes_each_decision_to_its_destination_table(
    spark, odd_dir, tmp_path
):
    routed_df = stream_route_incoming(spark, odd_dir, str(tmp_path))
    for name, decisions in DESTINATIONS.items():
        stored_df = spark.read.parquet(f"{tmp_path}/{name}").select(routed_df.columns)
        assert_same_rows(
            stored_df, routed_df.filter(routed_df.decision.isin(*decisions))
        )


def test_files_added_between_runs_are_counted_once(spark, odd_dir, tmp_path):
    folders = [tmp_path / f"source_{source_id}" for source_id in (1, 2)]
    for folder in folders:
        folder.mkdir()
    sources = SourceFiles([str(folder) for folder in folders], multi_line=[True, True])
    stream_csv_folders(spark, odd_dir, f"{tmp_path}/out", sources)
    remove_checkpoint_commit(tmp_path / "out", 0)
    for file in tmp_path.glob("out/exported/*/*.csv"):
        shutil.copy(file, tmp_path / file.parent.name)
    doubled_dir = write_tables(
        tmp_path / "twice",
        odd_tables() | {name: odd_tables()[name] * 2 for name in SOURCE_TABLES},
    )
    assert_matches_reference_sql(
        stream_csv_folders(spark, odd_dir, f"{tmp_path}/out", sources),
        "stream_csv_folders",
        doubled_dir,
    )


def test_file_added_before_first_run_is_preserved_and_counted(
    spark, empty_dir, tmp_path
):
    existing_file = tmp_path / "drop" / "source_1" / "early.csv"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("name,address,city,zip\nAcme,1 Oak Rd,X,7\n")
    assert_same_rows(
        stream_csv_folders(spark, empty_dir, str(tmp_path)),
        [("ACME", "1 OAK ROAD", "X", "00007", 1, 1)],
    )
    assert existing_file.exists()
