"""Tests that every job with a SQL specification returns the same columns and rows as its reference query."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest

from orgweave.catalog import get_all_jobs
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    sample_dir,
    specification,
)

JOBS_WITH_SQL_SPEC = [name for name in get_all_jobs() if specification(name)]
JOBS_WITH_STORAGE = [
    name
    for name, job in get_all_jobs().items()
    if "folder" in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    """Yield a function that returns a job's result.

    Query planning dominates the runtime of small jobs, so the next few jobs are submitted concurrently.
    Jobs that write output get one folder per input, and ``rerun`` runs the job a second time in that folder.
    """
    root = tmp_path_factory.mktemp("jobs")

    def run_job(name: str, data_dir: str, previous_run: Future | None) -> pa.Table:
        if previous_run:
            previous_run.result()
        folder_args = (
            [f"{root}/{Path(data_dir).name}/{name}"]
            if name in JOBS_WITH_STORAGE
            else []
        )
        return get_all_jobs()[name](
            spark.newSession(), data_dir, *folder_args
        ).toArrow()

    @cache
    def submit_job(name: str, data_dir: str, rerun: bool) -> Future:
        return pool.submit(
            run_job,
            name,
            data_dir,
            submit_job(name, data_dir, False) if rerun else None,
        )

    def get_result(
        name: str,
        data_dir: str,
        job_names: list[str] = JOBS_WITH_SQL_SPEC,
        rerun: bool = False,
    ) -> pa.Table:
        index = job_names.index(name)
        return [
            submit_job(job_name, data_dir, rerun)
            for job_name in job_names[index : index + 6]
        ][0].result()

    with ThreadPoolExecutor(4) as pool:
        yield get_result


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_matches_sql_on_edge_case_tables(result_of, odd_dir, name):
    assert_matches_reference_sql(result_of(name, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", JOBS_WITH_STORAGE)
def test_rerun_in_same_folder_is_idempotent(result_of, odd_dir, name):
    second_run, first_run = (
        result_of(name, odd_dir, JOBS_WITH_STORAGE, rerun) for rerun in (True, False)
    )
    generated_columns = ["id"] if name == "master_build" else []
    assert_same_rows(
        second_run.drop_columns(generated_columns),
        first_run.drop_columns(generated_columns),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_matches_sql_on_sample_tables(result_of, name):
    assert_matches_reference_sql(
        result_of(name, sample_dir("sf0.01")), name, sample_dir("sf0.01")
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_matches_sql_on_empty_tables(result_of, empty_dir, name):
    assert_matches_reference_sql(result_of(name, empty_dir), name, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in get_all_jobs() if name not in JOBS_WITH_SQL_SPEC]
)
def test_jobs_without_sql_spec_return_no_rows_or_zeros_on_empty_tables(
    spark, empty_dir, name
):
    rows = get_all_jobs()[name](spark, empty_dir).collect()
    assert {value for row in rows for value in row if not isinstance(value, str)} <= {0}
