"""Clean and standardize raw records. Cleaning is a projection, so it works on batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions.rules import RuleSet
from orgweave.functions.text import (
    normalize_zipcode,
    null_if_missing,
    plain_text,
    trim_to_null,
)
from orgweave.model import FIELDS, LOCATION_COLUMNS, SOURCE_COLUMN
from orgweave.operators.columns import compute_once


def standardize_nulls(records: DataFrame) -> DataFrame:
    """Replace the sources' missing-value placeholders with nulls, leaving other values unchanged."""
    return records.withColumns({field: null_if_missing(field) for field in FIELDS})


def plain_field(field: str) -> Column:
    """Normalize a raw field to plain text. Zip codes are also normalized to five characters."""
    text = plain_text(field)
    return normalize_zipcode(text) if field == "zipcode" else text


def clean_field(field: str, rules: RuleSet) -> Column:
    """Normalize a raw field and apply the standardization rules."""
    return rules.standardize(field, plain_field(field))


def normalize(records: DataFrame) -> DataFrame:
    """Normalize all record fields to plain text without applying any rules."""
    return compute_once(records, {field: plain_field(field) for field in FIELDS})


def clean(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Normalize all record fields and standardize addresses and names. Other columns pass through.

    Empty strings produced by cleaning and trailing whitespace left by rules are preserved.
    """
    return compute_once(records, {field: clean_field(field, rules) for field in FIELDS})


def clean_and_trim(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Convert raw records to the master table's format by applying `clean`, then `trim_fields`."""
    return trim_fields(clean(records, rules))


def clean_locations(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Return only the location columns, cleaned and trimmed."""
    return compute_once(
        records.select(LOCATION_COLUMNS),
        {field: F.trim(clean_field(field, rules)) for field in LOCATION_COLUMNS},
    )


def trim_fields(records: DataFrame) -> DataFrame:
    """Trim every field and convert empty strings to null."""
    return records.withColumns({field: trim_to_null(field) for field in FIELDS})


def to_stage(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Build staging records with the normalized name and address both before and after standardization."""
    standardized_cols = {
        f"clean_{field}": rules.standardize(field, field)
        for field in ("entity", "address")
    }
    staging_df = normalize(records).withColumns(standardized_cols)
    return staging_df.select(
        "entity",
        "clean_entity",
        "address",
        "clean_address",
        "city",
        "zipcode",
        SOURCE_COLUMN,
    )


def from_stage(staging_df: DataFrame) -> DataFrame:
    """Select the cleaned records from a staging DataFrame."""
    return staging_df.selectExpr(
        "clean_entity AS entity",
        "clean_address AS address",
        "city",
        "zipcode",
        SOURCE_COLUMN,
    )


def is_complete() -> Column:
    """Return a predicate that is true when all record fields are non-null."""
    return F.expr(" AND ".join(f"{field} IS NOT NULL" for field in FIELDS))


def null_field_names() -> Column:
    """Return an array column with the names of a record's null fields."""
    name_exprs = ", ".join(f"if({field} IS NULL, '{field}', NULL)" for field in FIELDS)
    return F.expr(f"array_compact(array({name_exprs}))")


def filter_non_null_records(records: DataFrame) -> DataFrame:
    """Keep records with no null fields."""
    return records.filter(is_complete())


def filter_non_empty_records(records: DataFrame) -> DataFrame:
    """Keep records with no null or empty fields, since only those can be compared."""
    return records.filter(" AND ".join(f"{field} != ''" for field in FIELDS))


def count_raw_values(records: DataFrame, field: str) -> DataFrame:
    """Return each distinct non-missing ``raw`` value of a field, its normalized form ``plain`` and ``row_count``."""
    counts = records.groupBy(F.col(field).alias("raw")).agg(
        F.count("*").alias("row_count")
    )
    return compute_once(counts, {"plain": plain_text("raw")}).filter(
        "plain IS NOT NULL"
    )


def count_normalized_values(records: DataFrame, field: str) -> DataFrame:
    """Return the ``row_count`` for each distinct non-missing normalized value (``plain``) of a field."""
    normalized_df = compute_once(
        records.select(field), {"plain": plain_text(field)}
    ).filter("plain IS NOT NULL")
    return normalized_df.groupBy("plain").agg(F.count("*").alias("row_count"))


def with_base_name(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Replace the raw ``entity`` with its trimmed base name: legal suffixes removed, brand rules not applied.

    Records with a null or empty base name are dropped.
    """
    base_name = F.trim(rules.rewrite("entity", plain_field("entity")))
    return compute_once(records, {"entity": base_name}).filter("entity != ''")
