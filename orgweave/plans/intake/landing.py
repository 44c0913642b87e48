"""Write records to files and validate the copies with row counts and checksums."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.model import FIELDS, MASTER_COLUMNS, MASTER_SCHEMA, SOURCE_COLUMN
from orgweave.operators.columns import union_all
from orgweave.runtime import new_work_folder
from orgweave.sources.files import FORMATS, read_records, write_records, write_table
from orgweave.sources.source_files import union_sources
from orgweave.sources.tables import SOURCE_TABLES, Tables

CHECKSUM_BUCKETS = 256

# Control characters that delimit fields and represent null when computing a row's fingerprint.
_FIELD_SEPARATOR = "\x1f"
_NULL_SENTINEL = "\x1e"


class ChecksumMismatch(Exception):
    """Raised when a copy does not contain the same rows as its source."""


def compute_checksums(records: DataFrame) -> DataFrame:
    """Return the ``row_count`` and an order-independent sum of row CRC-32 values per source and ``bucket``."""
    serialized_row = F.concat_ws(
        _FIELD_SEPARATOR,
        *[F.coalesce(field, F.lit(_NULL_SENTINEL)) for field in FIELDS],
    )
    return (
        records.select(
            SOURCE_COLUMN, F.crc32(serialized_row.cast("binary")).alias("fingerprint")
        )
        .groupBy(
            SOURCE_COLUMN,
            F.expr(f"cast(fingerprint % {CHECKSUM_BUCKETS} AS int) AS bucket"),
        )
        .agg(F.count("*").alias("row_count"), F.sum("fingerprint").alias("checksum"))
    )


def verify_checksums(records: DataFrame, expected: DataFrame) -> None:
    """Raise `ChecksumMismatch`, listing the affected buckets, unless ``records`` has the ``expected`` checksums.

    Only one row per source and bucket is collected to the driver.
    """
    mismatches = set(compute_checksums(records).collect()) ^ set(expected.collect())
    if mismatches:
        buckets = sorted({(row[SOURCE_COLUMN], row.bucket) for row in mismatches})
        raise ChecksumMismatch(
            f"The copy differs in these (file_name, bucket) pairs: {buckets}"
        )


def land_sources(sources: Sequence[DataFrame], folder: str) -> DataFrame:
    """Copy each source unchanged to ``folder``/source_<number>, then write, verify and return the checksums."""
    landed_dfs = [
        write_table(df, f"{folder}/source_{number}")
        for number, df in enumerate(sources, 1)
    ]
    expected = write_table(
        compute_checksums(union_sources(sources)), f"{folder}/checksums"
    )
    verify_checksums(union_sources(landed_dfs), expected)
    return expected


def rewrite_by_source(master: DataFrame, path: str, file_format: str) -> DataFrame:
    """Overwrite ``path`` with the first source's rows, append the other sources, and read the result back."""
    write_records(master.filter(f"{SOURCE_COLUMN} = 1"), path, file_format, "overwrite")
    write_records(master.filter(f"{SOURCE_COLUMN} != 1"), path, file_format, "append")
    return read_records(master.sparkSession, path, MASTER_SCHEMA, file_format)


@job
def load_checksums(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land both sources and verify with row counts and checksums that nothing was lost or changed."""
    tables = Tables(spark, data_dir)
    return land_sources(
        [tables.read(name) for name in SOURCE_TABLES], folder or new_work_folder(spark)
    )


@job
def write_and_append(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Round-trip the master through an append, an overwrite and another append in each file format."""
    master = Tables(spark, data_dir).master()
    folder = folder or new_work_folder(spark)
    round_trip_dfs = []
    for file_format in FORMATS:
        path = f"{folder}/{file_format}"
        write_records(
            master.filter(f"{SOURCE_COLUMN} = 2"), path, file_format, "append"
        )
        round_trip_dfs.append(
            rewrite_by_source(master, path, file_format).withColumn(
                "file_format", F.lit(file_format)
            )
        )
    return union_all(round_trip_dfs).select("file_format", *MASTER_COLUMNS)
