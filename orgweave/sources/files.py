"""CSV and Parquet I/O and path utilities for any file system that Spark supports."""

import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

FORMATS = ("csv", "parquet")
MODES = ("overwrite", "append")

# Approximate micro-batch size, in bytes per core, when a stream processes a backlog.
STREAM_BYTES_PER_CORE = 256 << 20

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class PathStatus(NamedTuple):
    """File system metadata for a file or folder. A folder's size includes all of its contents."""

    is_folder: bool
    size: int
    modified_at: int


def write_records(
    df: DataFrame,
    path: str,
    file_format: str = "csv",
    mode: str = "overwrite",
    **options,
) -> None:
    """Overwrite or append to the folder ``path``, creating it if needed.

    Every CSV file gets a header, and CSV values are trimmed unless the writer ``options`` override this.
    """
    _require_supported("format", file_format, FORMATS)
    _require_supported("mode", mode, MODES)
    df.write.options(header=True, **{_SUCCESS_MARKER_SETTING: True}).save(
        path, file_format, mode, **options
    )


def read_records(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "csv",
    multi_line: bool = True,
) -> DataFrame:
    """Read the output of `write_records` with an explicit schema. Empty CSV strings are read as null.

    Disable ``multi_line`` if values contain no line breaks, so that Spark can split large files.
    """
    _require_supported("format", file_format, FORMATS)
    return spark.read.load(
        path, file_format, schema, header=True, multiLine=multi_line, lineSep="\n"
    )


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that picks up every file, regardless of its modification time."""
    return spark.readStream.options(
        maxBytesPerTrigger=STREAM_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
        maxFileAge="36500d",
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet folder ``path`` with ``df`` and read it back."""
    write_records(df, path, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Like `write_table`, but partitioned by ``partition_column``, so each partition can be read separately."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partitionBy=partition_column
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def list_committed_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List the names of folders in ``parent`` that match the glob ``pattern`` and have a success marker."""
    return [
        marker.split("/")[-2]
        for marker in glob_paths(spark, f"{parent}/{pattern}/{_SUCCESS_MARKER}")
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match the glob ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def glob_any_of(values: Iterable) -> str:
    """Build a glob pattern that matches any of ``values``."""
    return "{" + ",".join(map(str, values)) + "}"


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist, and return its path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted by `remove` or when the application exits."""

    def __init__(self, context: SparkContext, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(context, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def require_disjoint_paths(
    spark: SparkSession, outputs: Sequence[str], inputs: Sequence[str]
) -> None:
    """Refuse ``outputs`` of which one, by being replaced, would take an input or another output with it."""
    fs_paths = [_get_fs_and_path(spark, path) for path in (*outputs, *inputs)]
    folders = [
        fs.makeQualified(path).toString().rstrip("/") + "/" for fs, path in fs_paths
    ]
    for output, folder in zip(outputs, folders):
        if sum(other.startswith(folder) for other in folders) > 1:
            raise ValueError(
                f"The output folder {output} holds an input or another output."
            )


def get_path_status(spark: SparkSession, path: str) -> PathStatus:
    """Return the metadata for ``path`` without reading its data."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return PathStatus(status.isDirectory(), size, status.getModificationTime())


def _get_fs_and_path(spark: SparkSession | SparkContext, path: str):
    """Return the Hadoop FileSystem and Path objects, since PySpark has no file system API of its own."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _require_supported(option_name: str, value: str, allowed: tuple[str, ...]) -> None:
    if value not in allowed:
        raise ValueError(
            f"Unsupported {option_name} {value!r}: expected one of {', '.join(allowed)}."
        )
