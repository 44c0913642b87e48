"""Registry of jobs that run on a directory of tables, and their reference SQL.

A job is a function of ``(spark, data_dir)``. Jobs that persist data also take a ``folder`` to write to
and resume from it when given the same one again. By default, each run uses a new directory.

If a job's result can be expressed in SQL, a file named after the job sits next to its module. The SQL uses
the DuckDB dialect and shares no code with the job, so the tests use it as an independent oracle. An
``-- include: <file>`` directive expands to the CTEs in that file, resolved relative to this package.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGE_FOLDER = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"^-- include: (\S+)$", re.MULTILINE)
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register ``function`` as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Discover and return all master-data jobs, keyed by name."""
    for package in ("plans", "streaming"):
        for module in pkgutil.walk_packages(
            [str(_PACKAGE_FOLDER / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def load_reference_sql(function: Job, variant: str = "") -> str | None:
    """Load the reference query that returns the same rows as the job, or None if it has none.

    Jobs that may assign arbitrary new IDs only have the "_without_ids" ``variant``.
    """
    path = Path(inspect.getfile(function)).with_name(
        f"{function.__name__}{variant}.sql"
    )
    return expand_includes(path.read_text(encoding="utf-8")) if path.exists() else None


def expand_includes(sql: str) -> str:
    """Recursively expand the include directives in ``sql``."""

    def load_include(match: re.Match) -> str:
        return (
            expand_includes(
                (_PACKAGE_FOLDER / match[1]).read_text(encoding="utf-8")
            ).removesuffix(",")
            + ","
        )

    return _INCLUDE_PATTERN.sub(load_include, sql.rstrip()).replace(
        "),\nSELECT", ")\nSELECT"
    )
