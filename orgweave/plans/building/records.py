"""Classification of cleaned source records, which determines how the build processes them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.model import FIELDS, LOCAL_NAME_COLUMNS, RECORD_COLUMNS, SOURCE_COLUMN
from orgweave.operators.cleaning import (
    clean,
    clean_and_trim,
    filter_non_null_records,
    is_complete,
    standardize_nulls,
    null_field_names,
)
from orgweave.operators.ordering import (
    with_previous_values,
    number_rows,
    slice_large_groups,
)
from orgweave.operators.record_classes import candidates, classify, count_copies
from orgweave.runtime import checkpoint, new_work_folder
from orgweave.sources.files import write_partitioned
from orgweave.sources.tables import Tables


def quarantine_incomplete(records: DataFrame, rules: RuleSet, folder: str) -> DataFrame:
    """Clean incomplete records and write each to ``folder`` under ``null_column=<field>`` for every missing field.

    Cleaning never introduces or fills nulls, so the filter runs first and only these few records are cleaned.
    """
    incomplete = clean(standardize_nulls(records).filter(~is_complete()), rules)
    by_null_column = incomplete.select(
        F.explode(null_field_names()).alias("null_column"), *RECORD_COLUMNS
    )
    return write_partitioned(
        by_null_column.hint("rebalance", "null_column"), folder, "null_column"
    )


def count_duplicates(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the cleaned records duplicated within a source, with counts of ``copies`` and distinct ``raw_forms``."""
    raw_counts = records.groupBy(*RECORD_COLUMNS).agg(F.count("*").alias("copies"))
    return (
        filter_non_null_records(clean(raw_counts, rules))
        .groupBy(*RECORD_COLUMNS)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("raw_forms"))
        .filter("copies > 1")
    )


def number_addresses(counted: DataFrame) -> DataFrame:
    """Return the non-duplicate records whose name has other addresses in its city and zip code, numbered by address."""
    group_keys = [*LOCAL_NAME_COLUMNS, SOURCE_COLUMN]
    sliced = slice_large_groups(
        checkpoint(candidates(counted, LOCAL_NAME_COLUMNS)), group_keys, ["address"]
    )
    return with_previous_values(
        sliced, group_keys, ["address"], number="address_no"
    ).selectExpr(
        *RECORD_COLUMNS,
        "variants AS group_addresses",
        "cast(address_no AS int) AS address_no",
    )


def identify(counted: DataFrame) -> DataFrame:
    """Assign each record a consecutive ``id``, ordered by zip code, city and address, and a content hash ``record_key``."""
    numbered = number_rows(
        counted, ["zipcode", "city", "address", "entity", SOURCE_COLUMN], "id"
    )
    record_key = F.sha2(
        F.concat_ws("|", *FIELDS, F.col(SOURCE_COLUMN).cast("string")), 256
    )
    return numbered.select(
        "id", record_key.alias("record_key"), *RECORD_COLUMNS, "copies"
    )


@job
def null_records_by_column(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine the records excluded from the master because of a missing field, partitioned by that field."""
    tables = Tables(spark, data_dir)
    path = f"{folder or new_work_folder(spark)}/incomplete"
    return quarantine_incomplete(tables.sources(spread=False), tables.rules(), path)


@job
def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct record as single, repeated or candidate, by location and by name."""
    tables = Tables(spark, data_dir)
    return classify(checkpoint(count_copies(clean(tables.sources(), tables.rules()))))


@job
def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact duplicates within each source, and count how many match only after cleaning."""
    tables = Tables(spark, data_dir)
    return count_duplicates(tables.sources(), tables.rules())


@job
def multi_address_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that are branches or address variants of a name within one city and zip code."""
    tables = Tables(spark, data_dir)
    return number_addresses(
        checkpoint(count_copies(clean(tables.sources(), tables.rules())))
    )


@job
def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic id and content hash to every distinct cleaned record."""
    tables = Tables(spark, data_dir)
    return identify(count_copies(clean_and_trim(tables.sources(), tables.rules())))
