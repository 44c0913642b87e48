"""Reusable lookup tables that map source spellings to their standardized forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.functions.text import (
    normalize_zipcode,
    plain_text,
    without_legal_forms,
    words,
)
from orgweave.operators.cleaning import count_normalized_values, count_raw_values
from orgweave.operators.columns import compute_once
from orgweave.operators.skew import skew_safe_join
from orgweave.sources.tables import Tables

# A city spelling within this edit distance of its zip's most frequent spelling is treated as a misspelling.
MAX_CITY_EDITS = 3


def build_address_lookup(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each raw address with its normalized form, standardized form and row count."""
    return count_raw_values(records, "address").select(
        F.col("raw").alias("raw_address"),
        F.col("plain").alias("plain_address"),
        rules.rewrite("address", "plain").alias("clean_address"),
        "row_count",
    )


def build_name_lookup(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Map each raw name to its suffix-stripped and brand-standardized forms, with the last matching brand rule."""
    stripped = count_raw_values(records, "entity").withColumn(
        "stripped_name", rules.rewrite("entity", "plain")
    )
    last_match = F.try_element_at(rules.brand_wins("stripped_name"), F.lit(-1))
    return stripped.withColumn("last_win", last_match).selectExpr(
        "raw AS raw_name",
        "stripped_name",
        "coalesce(last_win.brand, stripped_name) AS clean_entity",
        "last_win.rule_no AS brand_rule_no",
        "row_count",
    )


def build_stripped_name_lookup(records: DataFrame) -> DataFrame:
    """Strip all trailing legal suffixes from each normalized name and count the words removed."""
    names = count_normalized_values(records, "entity").filter("plain != ''")
    return names.withColumn("stripped_name", without_legal_forms("plain")).select(
        F.col("plain").alias("plain_name"),
        "stripped_name",
        (F.size(words("plain")) - F.size(words("stripped_name"))).alias(
            "words_removed"
        ),
        "row_count",
    )


def build_city_lookup(records: DataFrame, max_edits: int = MAX_CITY_EDITS) -> DataFrame:
    """Map each city spelling to its zip's most frequent spelling if within ``max_edits``, otherwise to itself."""
    spellings = records.groupBy("zipcode", "city").agg(F.count("*").alias("row_count"))
    counts = (
        compute_once(
            spellings, {field: plain_text(field) for field in ("zipcode", "city")}
        )
        .filter("zipcode != '' AND city != ''")
        .groupBy(normalize_zipcode("zipcode").alias("zipcode"), "city")
        .agg(F.sum("row_count").alias("row_count"))
    )
    most_frequent = counts.groupBy("zipcode").agg(
        F.expr("min_by(city, struct(-row_count, city)) AS usual_city")
    )
    return skew_safe_join(counts, most_frequent, ["zipcode"]).withColumn(
        "standard_city",
        F.expr(
            f"if(levenshtein(city, usual_city, {max_edits}) >= 0, usual_city, city)"
        ),
    )


@job
def address_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw address spelling to its standardized form."""
    tables = Tables(spark, data_dir)
    return build_address_lookup(tables.sources(spread=False), tables.rewrite_rules())


@job
def name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw business name to its form without legal suffixes and to its brand."""
    tables = Tables(spark, data_dir)
    return build_name_lookup(tables.sources(spread=False), tables.rules())


@job
def strip_suffixes_fully(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip all stacked legal suffixes, including those left by the rules' fixed number of passes."""
    return build_stripped_name_lookup(Tables(spark, data_dir).sources(spread=False))


@job
def standardize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to its zip's most frequent spelling when the edit distance is small."""
    return build_city_lookup(Tables(spark, data_dir).sources(spread=False))
