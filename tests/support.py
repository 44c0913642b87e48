"""Helpers for building inputs, simulating job crashes and comparing results."""

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from orgweave.catalog import get_all_jobs, load_reference_sql, expand_includes
from orgweave.runtime import (
    CHECKPOINT_SETTING,
    arrow_batch,
    arrow_schema,
    create_local_df,
    start_session,
)
from orgweave.sources.tables import SCHEMAS

Rows = DataFrame | pa.Table | Iterable[tuple]


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a job."""


def local_session(scratch_dir: Path) -> SparkSession:
    """Start a small local SparkSession that writes all its files under ``scratch_dir``.

    The session time zone is not UTC, since results must not depend on it.
    """
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_SETTING: str(scratch_dir / "shared"),
    }
    return start_session("orgweave tests", settings)


def sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_rows(path: Path, rows: list[tuple], schema: str) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_batches([arrow_batch(rows, arrow_schema(schema))]), path
    )


def write_tables(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write the input tables as Parquet files and return their directory."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", rows, SCHEMAS[name])
    return str(folder)


@contextmanager
def stop_at(owner, function_name: str, call: int = 1) -> Iterator[None]:
    """Temporarily patch the named function to raise `SimulatedCrash` on invocation number ``call`` (1-based)."""
    original = getattr(owner, function_name)
    call_counter = count(1)

    def inject_crash(*args):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, function_name, inject_crash)
        yield


def specification(job_name: str) -> str | None:
    """Return a job's reference SQL, falling back to the variant without IDs."""
    job = get_all_jobs()[job_name]
    return load_reference_sql(job) or load_reference_sql(job, "_without_ids")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def select_rows(data_dir: str, query: str, *includes: str) -> list[tuple]:
    """Run a query and return its rows. The query may use CTEs from the library SQL files listed in ``includes``."""
    preamble = (
        ["WITH RECURSIVE", *(f"-- include: {file}" for file in includes)]
        if includes
        else []
    )
    return as_tuples(
        run_sql(expand_includes("\n".join([*preamble, query.strip()])), data_dir)
    )


def get_latest_verdicts(data_dir: str) -> dict[tuple[int, int], bool]:
    """Return the latest verdict for each labelled pair."""
    rows = select_rows(
        data_dir,
        "SELECT id_1, id_2, is_match FROM labelled",
        "operators/labelled_pairs.sql",
    )
    return {(id_1, id_2): is_match for id_1, id_2, is_match in rows}


def component_labels(edges: Iterable[tuple]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {}
    for src, dst, *_ in edges:
        smaller, larger = sorted(
            (components.setdefault(src, {src}), components.setdefault(dst, {dst})),
            key=len,
        )
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def as_tuples(rows: Rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows and their duplicate counts match, ignoring order. Floats are compared to nine decimal places."""
    actual, expected = (
        Counter(tuple(map(_normalize_value, row)) for row in as_tuples(rows))
        for rows in (actual, expected)
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} too many: {unexpected[:3]}; {len(missing)} too few: {missing[:3]}"


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, job_name: str, data_dir: str
) -> None:
    """Assert that ``result`` matches the schema and rows of the job's reference SQL.

    If the SQL omits IDs, check that they are unique, and equal to ``old_id`` where it is set or positive otherwise.
    """
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(specification(job_name), data_dir)
    if not load_reference_sql(get_all_jobs()[job_name]):
        assert len(actual["id"].drop_null().unique()) == actual.num_rows
        for row in actual.to_pylist():
            assert (
                row["id"] > 0
                if row.get("old_id") is None
                else row["id"] == row["old_id"]
            )
        actual = actual.drop_columns("id")
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected)


def assert_maps(
    spark: SparkSession,
    expression: Callable[[str], Column],
    cases: Mapping,
    column: str = "value",
) -> None:
    """Assert that ``expression`` maps each input string in ``cases`` to its expected value."""
    input_df = create_local_df(spark, [(text,) for text in cases], f"{column} string")
    assert (
        dict(as_tuples(input_df.select(column, expression(column).alias("result"))))
        == cases
    )


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value:.9f}"
    return tuple(value) if isinstance(value, list) else value
