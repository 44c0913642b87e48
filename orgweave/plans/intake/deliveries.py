"""Ingestion checks that quarantine malformed lines and records that fail postal directory validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.csv_text import is_well_quoted, split_fields, unquote
from orgweave.model import FIELDS, RECORD_COLUMNS, SOURCE_COLUMN, SOURCES
from orgweave.operators.cleaning import is_complete, standardize_nulls, normalize
from orgweave.runtime import new_work_folder
from orgweave.sources.files import write_partitioned
from orgweave.sources.source_files import source_columns
from orgweave.sources.tables import Tables


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV line into four fields and a ``status``, skipping blank lines and the first line of each file.

    Fields are mapped by position: missing fields are null and extra fields are dropped. The status is the first
    that applies, in order: ``bad_quote`` (no field can be parsed reliably), ``header``, ``short``, ``long``, ``ok``.
    """
    line = F.col("line_text")
    tokenized = lines.filter("line_no != 1 AND trim(line_text) != ''").withColumn(
        "fields", F.when(is_well_quoted(line), split_fields(line))
    )
    status = (
        F.when(F.isnull("fields"), "bad_quote")
        .when(
            line.isin([",".join(source_columns(source)) for source in SOURCES]),
            "header",
        )
        .when(F.size("fields") < len(FIELDS), "short")
        .when(F.size("fields") > len(FIELDS), "long")
        .otherwise("ok")
    )
    values = [
        unquote(F.get("fields", idx)).alias(field) for idx, field in enumerate(FIELDS)
    ]
    return standardize_nulls(
        tokenized.select(
            "file_id",
            "line_no",
            SOURCE_COLUMN,
            *values,
            status.alias("status"),
            "line_text",
        )
    )


def write_parsed(parsed: DataFrame, folder: str) -> DataFrame:
    """Store good lines under ``outcome=accepted``, and the others with their text under ``outcome=quarantined``."""
    text_if_invalid = F.expr("if(status = 'ok', NULL, line_text)")
    return _write_by_outcome(
        parsed.withColumn("line_text", text_if_invalid), "status", folder
    )


def validate(records: DataFrame, zip_directory: DataFrame) -> DataFrame:
    """Normalize raw records and add their validation result as ``verdict``.

    The result is the first that applies, in order: ``missing_field``, ``bad_zip``, ``unknown_zip``,
    ``wrong_city``, ``ok``.
    """
    cities_by_zip = zip_directory.select(
        "zipcode", F.array_append("other_cities", F.col("city")).alias("cities")
    )
    status = (
        F.when(
            ~is_complete() | F.expr("'' IN (entity, address, city)"), "missing_field"
        )
        .when(F.expr("zipcode NOT RLIKE '^[0-9]{5}$' OR zipcode = '00000'"), "bad_zip")
        .when(F.isnull("cities"), "unknown_zip")
        .when(F.expr("array_contains(cities, city)"), "ok")
        .otherwise("wrong_city")
    )
    return (
        normalize(records)
        .join(cities_by_zip, "zipcode", "left")
        .select(*RECORD_COLUMNS, status.alias("verdict"))
    )


def write_validated(validated: DataFrame, folder: str) -> DataFrame:
    """Store good records under ``outcome=accepted`` and the others under ``outcome=quarantined``."""
    return _write_by_outcome(validated, "verdict", folder)


def _write_by_outcome(df: DataFrame, status_column: str, folder: str) -> DataFrame:
    outcome = F.expr(f"if({status_column} = 'ok', 'accepted', 'quarantined')")
    return write_partitioned(df.withColumn("outcome", outcome), folder, "outcome").drop(
        "outcome"
    )


@job
def parse_deliveries(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse delivered CSV text using the declared schema and quarantine the malformed lines."""
    parsed = parse_lines(Tables(spark, data_dir).read("csv_lines"))
    return write_parsed(parsed, f"{folder or new_work_folder(spark)}/lines").drop(
        "line_text"
    )


@job
def validate_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check every record for missing fields and against the postal directory, and quarantine the failures."""
    tables = Tables(spark, data_dir)
    validated = validate(tables.sources(), tables.zip_directory())
    return write_validated(validated, f"{folder or new_work_folder(spark)}/validated")
