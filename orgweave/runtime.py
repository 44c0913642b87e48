"""Spark session setup, the shared work folder, and reliable checkpoints that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orgweave.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Approximate maximum number of rows per task, used when a comparison's row count is known.
ROWS_PER_TASK = 500_000

_SCRATCH_FOLDER: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_folder", default=None
)


def start_session(
    app_name: str = "orgweave", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the UTC time zone and adaptive skew join handling enabled.

    Text is small but CPU-intensive to process, so even small shuffles keep several partitions.
    """
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.checkpoint.compress": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def task_count(spark: SparkSession, rows: int = 0) -> int:
    """Return the number of tasks to use for work whose cost is not reflected in its input size.

    This is the largest of the core count, the shuffle partition count and the task count needed for ``rows``.
    Spark's default shuffle partition count is meant for clusters, so it is ignored in local mode.
    """
    context = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    partitions = (
        spark.conf.get(conf_key, None)
        if context.master.startswith("local")
        else spark.conf.get(conf_key)
    )
    return max(context.defaultParallelism, int(partitions or 0), rows // ROWS_PER_TASK)


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` evenly into `task_count` partitions before expensive per-row work."""
    return rows.repartition(task_count(rows.sparkSession))


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    # Spark reads the setting only at startup, so apply any later change here.
    if configured_dir and (
        current_dir is None
        or urlparse(configured_dir).path.strip("./") not in current_dir
    ):
        context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="orgweave-"))
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str = "job") -> str:
    """Return a unique folder path on shared storage."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Scope checkpoints to the block. They are deleted on exit and must not be read afterwards."""
    folder = TemporaryFolder(spark.sparkContext, get_shared_folder(spark))
    token = _SCRATCH_FOLDER.set(folder)
    try:
        yield
    finally:
        _SCRATCH_FOLDER.reset(token)
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` on shared storage and truncate their lineage."""
    if _SCRATCH_FOLDER.get():
        return checkpoint_as_table(rows)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_table(rows: DataFrame, **options: str) -> DataFrame:
    """Checkpoint ``rows`` as Parquet with the writer ``options``, so later plans get accurate size statistics.

    This matters for record pairs, which the optimizer assumes are no larger than their input and might broadcast.
    Outside a `scratch_space`, the table is kept until the application exits.
    """
    spark = rows.sparkSession
    folder = _SCRATCH_FOLDER.get() or _application_scratch(
        spark.sparkContext, get_shared_folder(spark)
    )
    path = f"{folder.path}/table-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path, **options)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_and_count(
    rows: DataFrame, *conditions: str, step: int = 1
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Checkpoint ``rows`` and count those that match each SQL condition (default: all).

    Loops should pass their 1-based iteration number as ``step``. A plain checkpoint inherits the
    optimizer's size estimate, which every self-join squares until query planning stalls, so every
    fourth iteration is written as a table to reset the estimate.
    """
    checkpointed_df = checkpoint(rows) if step % 4 else checkpoint_as_table(rows)
    [counts] = checkpointed_df.selectExpr(
        *[f"count_if({condition})" for condition in conditions or ["true"]]
    ).collect()
    return checkpointed_df, *counts


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string (``name type, ...``) to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def arrow_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame backed by a local relation from a few tuples, such as labels or fitted parameters."""
    return spark.createDataFrame(
        pa.Table.from_batches([arrow_batch(rows, arrow_schema(ddl))])
    )


@cache
def _application_scratch(context: SparkContext, parent: str) -> TemporaryFolder:
    return TemporaryFolder(context, parent)
