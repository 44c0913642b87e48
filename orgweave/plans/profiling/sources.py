"""Profile source data quality, the effect of each cleaning stage, and the overlap between the two sources."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.functions.text import (
    SPECIAL_CHARACTER_PATTERN,
    is_null_token,
    null_if_missing,
)
from orgweave.model import (
    FIELDS,
    LOCAL_NAME_COLUMNS,
    LOCATION_COLUMNS,
    SOURCE_COLUMN,
    SOURCES,
)
from orgweave.operators.cleaning import (
    clean_and_trim,
    filter_non_null_records,
    standardize_nulls,
    plain_field,
)
from orgweave.operators.columns import (
    compute_once,
    total,
    explode_grouping_keys,
    pad_with_labels,
)
from orgweave.operators.skew import split_by_group_size
from orgweave.runtime import task_count
from orgweave.sources.tables import Tables

COMPARED_KEYS = {
    "entity": ["entity"],
    "place": LOCATION_COLUMNS,
    "name": LOCAL_NAME_COLUMNS,
    "record": FIELDS,
}

# Maximum size of a (city, zip) group whose distinct locations and records are counted in a single task.
MAX_AREA_ROWS = 250_000

# The columns that hold the four fields before cleaning and after each cleaning stage.
_STAGES = (
    ("entity", "address", "city", "zipcode"),
    ("given_entity", "given_address", "given_city", "given_zipcode"),
    ("plain_entity", "plain_address", "plain_city", "plain_zipcode"),
    ("plain_entity", "standard_address", "plain_city", "plain_zipcode"),
    ("bare_entity", "standard_address", "plain_city", "plain_zipcode"),
    ("brand_entity", "standard_address", "plain_city", "plain_zipcode"),
)
_DISTINCT_KEY_SLICES = {
    "entities": slice(0, 1),
    "places": slice(1, 4),
    "records": slice(0, 4),
}


def profile_sources(records: DataFrame) -> DataFrame:
    """Count raw values per source and field that are missing, padded, or contain lowercase or special characters."""
    values = (
        records.unpivot(SOURCE_COLUMN, FIELDS, "field", "value")
        .groupBy(SOURCE_COLUMN, "field", "value")
        .count()
    )
    value_or_null = null_if_missing("value")
    labels = [(source, field) for source in SOURCES for field in FIELDS]
    return (
        pad_with_labels(values, labels, f"{SOURCE_COLUMN} int, field string")
        .groupBy(SOURCE_COLUMN, "field")
        .agg(
            total("count").alias("row_count"),
            total("count", F.isnull("value")).alias("nulls"),
            total("count", is_null_token("value")).alias("null_tokens"),
            F.count(value_or_null).alias("distinct_values"),
            total("count", value_or_null.rlike(r"\A\s|\s\z")).alias("outer_space"),
            total("count", value_or_null.rlike("[a-z]")).alias("lower_case"),
            total("count", value_or_null.rlike(SPECIAL_CHARACTER_PATTERN)).alias(
                "special"
            ),
            F.max(F.length(value_or_null)).alias("max_length"),
        )
    )


def measure_stages(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Count changed rows per cleaning stage, and distinct names, locations and records among rows without nulls.

    The stages are null tokens, text normalization, address rules, suffix rules and brand rules. A stage that
    does not modify names or locations reuses the previous stage's count, so each is computed once.

    Rules never change the city or zip, so a task holding an entire (city, zip) group counts its locations and
    records for every stage without a shuffle. Only names and the keys of skewed groups are shuffled as text.
    """
    keys = list(
        dict.fromkeys(
            stage[key_slice]
            for stage in _STAGES[1:]
            for key_slice in _DISTINCT_KEY_SLICES.values()
        )
    )
    change_predicates = {
        after: " OR ".join(
            f"NOT {old} <=> {new}" for old, new in zip(before, after) if old != new
        )
        for before, after in pairwise(_STAGES)
    }
    stack_args = [
        f"{key_no}, if(is_complete, array({', '.join(key)}), NULL), if({change_predicates.get(key, 'false')}, count, 0)"
        for key_no, key in enumerate(keys)
    ]
    keys_per_group = (
        _with_cleaning_stages(
            _partition_by_area(records, len(keys))
            .groupBy("share", "is_whole", *FIELDS)
            .count(),
            rules,
        )
        .selectExpr(
            "share",
            "is_whole",
            f"stack({len(keys)}, {', '.join(stack_args)}) AS (key_no, key, changed)",
        )
        .groupBy("share", "is_whole", "key_no", "key")
        .agg(F.sum("changed").alias("changed"))
    )
    # Keys that may span groups are shuffled once for all cleaning stages. For other keys, only counts are shuffled.
    shared_key = F.when(~F.col("is_whole") | (F.size("key") == 1), F.col("key"))
    changed_row_aggs = [
        total("changed", F.col("key_no") == keys.index(stage)).alias(
            f"changed_{stage_no}"
        )
        for stage_no, stage in enumerate(_STAGES[1:], 1)
    ]
    distinct_keys = (
        keys_per_group.groupBy(
            shared_key.alias("open_key"),
            F.when(shared_key.isNull(), F.col("key_no")).alias("counted_no"),
        )
        .agg(
            F.expr("bit_or(shiftleft(1, key_no)) AS key_nos"),
            F.count("key").alias("keys"),
            *changed_row_aggs,
        )
        .withColumn("keys", F.expr("if(open_key IS NULL, keys, 1)"))
    )

    def build_stage_metrics(stage_no: int) -> Column:
        counts = [
            total(
                "keys",
                F.expr(
                    f"getbit(key_nos, {keys.index(_STAGES[stage_no][key_slice])}) = 1"
                ),
            ).alias(name)
            for name, key_slice in _DISTINCT_KEY_SLICES.items()
        ]
        return F.struct(
            F.lit(stage_no).alias("stage_no"),
            total(f"changed_{stage_no}").alias("changed_rows"),
            *counts,
        )

    return distinct_keys.select(
        F.inline(F.array(*map(build_stage_metrics, range(1, len(_STAGES)))))
    )


def intersect_sources(records: DataFrame) -> DataFrame:
    """Return the raw records present in both sources, with row counts per source. Missing values compare equal."""
    return (
        standardize_nulls(records)
        .groupBy(*FIELDS)
        .agg(
            *[
                F.expr(f"count_if({SOURCE_COLUMN} = {source}) AS rows_{source}")
                for source in SOURCES
            ]
        )
        .withColumn("rows_common", F.least("rows_1", "rows_2"))
        .filter("rows_common > 0")
    )


def measure_overlap(records: DataFrame, rules: RuleSet) -> DataFrame:
    """For each key in `COMPARED_KEYS`, count the distinct cleaned values unique to each source and common to both."""
    values = (
        filter_non_null_records(clean_and_trim(records, rules))
        .select(explode_grouping_keys(COMPARED_KEYS, "compared_on"), SOURCE_COLUMN)
        .groupBy("compared_on", "key")
        .agg(
            F.min(SOURCE_COLUMN).alias("lowest"), F.max(SOURCE_COLUMN).alias("highest")
        )
    )
    return (
        pad_with_labels(
            values, [(name,) for name in COMPARED_KEYS], "compared_on string"
        )
        .groupBy("compared_on")
        .agg(
            F.expr("count_if(highest = 1) AS only_1"),
            F.expr("count_if(lowest = 2) AS only_2"),
            F.expr("count_if(lowest < highest) AS in_both"),
        )
        .withColumn("jaccard", F.expr("try_divide(in_both, only_1 + only_2 + in_both)"))
    )


def _partition_by_area(records: DataFrame, keys_per_row: int) -> DataFrame:
    """Repartition by ``share``, a hash of city and zip. Skewed groups are split up and have ``is_whole`` false."""
    keyed = records.select(
        *FIELDS, F.xxhash64(plain_field("city"), plain_field("zipcode")).alias("share")
    )
    small, skewed, *_ = split_by_group_size(keyed, ["share"], MAX_AREA_ROWS)
    tagged = small.select(*FIELDS, "share", F.lit(True).alias("is_whole"))
    if skewed is not None:
        tagged = tagged.union(
            skewed.select(
                *FIELDS, F.xxhash64(*FIELDS, F.spark_partition_id()), F.lit(False)
            )
        )
    return tagged.repartition(
        task_count(records.sparkSession, keys_per_row * records.count()), "share"
    )


def _with_cleaning_stages(raw: DataFrame, rules: RuleSet) -> DataFrame:
    nullified_columns = {f"given_{field}": null_if_missing(field) for field in FIELDS}
    normalized = compute_once(
        raw,
        nullified_columns | {f"plain_{field}": plain_field(field) for field in FIELDS},
    )
    return normalized.withColumns(
        {
            "standard_address": rules.rewrite("address", "plain_address"),
            "bare_entity": rules.rewrite("entity", "plain_entity"),
            "brand_entity": rules.standardize("entity", "plain_entity"),
            "is_complete": F.expr(
                " AND ".join(f"{name} IS NOT NULL" for name in nullified_columns)
            ),
        }
    )


@job
def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for missing values, surrounding whitespace, lowercase and special characters."""
    return profile_sources(Tables(spark, data_dir).sources(spread=False))


@job
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows changed by each cleaning stage and the remaining distinct names, locations and records."""
    tables = Tables(spark, data_dir)
    return measure_stages(tables.sources(spread=False), tables.rules())


@job
def common_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that match exactly across both sources before cleaning."""
    return intersect_sources(Tables(spark, data_dir).sources(spread=False))


@job
def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of names, locations and full records between the two sources after cleaning."""
    tables = Tables(spark, data_dir)
    return measure_overlap(tables.sources(), tables.rules())
