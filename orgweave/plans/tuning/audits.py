"""Audit existing rules against the sources to find high-impact, unused and overly broad rules."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.operators.cleaning import count_normalized_values
from orgweave.operators.columns import total, union_all, pad_with_labels
from orgweave.runtime import create_local_df
from orgweave.sources.tables import Tables


def count_rule_hits(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the rows and distinct normalized values changed by each rewrite rule."""
    hits = union_all(
        count_normalized_values(records, field).withColumn(
            "rule_no", F.explode(rules.rewrite_hits(field, "plain"))
        )
        for field in ("entity", "address")
    )
    labels = [(rule.rule_no, rule.applies_to) for rule in rules.rewrites]
    return (
        pad_with_labels(hits, labels, "rule_no bigint, applies_to string")
        .groupBy("rule_no")
        .agg(
            F.max("applies_to").alias("applies_to"),
            total("row_count").alias("rows_hit"),
            F.count("row_count").alias("values_hit"),
        )
    )


def audit_brand_rules(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the rows and names each brand rule is applied to, and the rows where it only matches inside a word."""
    matches = (
        count_normalized_values(records, "entity")
        .select(
            F.inline(rules.brand_wins(rules.rewrite("entity", "plain"))), "row_count"
        )
        .groupBy("rule_no", "name")
        .agg(F.sum("row_count").alias("row_count"))
    )
    rule_metadata = create_local_df(
        records.sparkSession,
        [
            (rule.rule_no, rule.brand, _whole_word_pattern(rule.needle))
            for rule in rules.brands
        ],
        "rule_no bigint, brand string, standing_alone string",
    )
    return (
        pad_with_labels(
            matches, [(rule.rule_no,) for rule in rules.brands], "rule_no bigint"
        )
        .join(rule_metadata, "rule_no")
        .groupBy("rule_no", "brand")
        .agg(
            total("row_count").alias("rows_won"),
            F.count("name").alias("names_won"),
            total("row_count", ~F.rlike("name", "standing_alone")).alias(
                "rows_inside_word"
            ),
        )
    )


def _whole_word_pattern(search_text: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}]){re.escape(search_text)}(?![\p{{L}}\p{{N}}])"


@job
def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each address and suffix rule fires."""
    tables = Tables(spark, data_dir)
    return count_rule_hits(tables.sources(spread=False), tables.rewrite_rules())


@job
def brand_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match counts for each brand rule, including partial-word matches."""
    tables = Tables(spark, data_dir)
    return audit_brand_rules(tables.sources(spread=False), tables.rules())
