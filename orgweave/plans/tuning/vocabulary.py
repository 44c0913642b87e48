"""Identify candidates for new abbreviation and suffix rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.functions.text import last_word, words
from orgweave.operators.cleaning import count_normalized_values
from orgweave.operators.columns import compute_once, total
from orgweave.operators.ordering import number_rows_with_cumulative_share
from orgweave.operators.verdicts import labelled_pairs
from orgweave.sources.tables import Tables

TOP_ENDINGS = 100

# A substitution seen in only one confirmed pair is more likely a typo than an abbreviation.
MIN_CONFIRMED_PAIRS = 2


def rank_address_words(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Rank the alphabetic words in standardized addresses by descending frequency, with their cumulative share."""
    word_counts = (
        count_normalized_values(records, "address")
        .select(
            F.explode(words(rules.rewrite("address", "plain"))).alias("word"),
            "row_count",
        )
        .filter(F.col("word").rlike(r"\A\p{L}+\z"))
        .groupBy("word")
        .agg(F.sum("row_count").alias("occurrences"))
    )
    return number_rows_with_cumulative_share(
        word_counts,
        [F.desc("occurrences"), "word"],
        "word_no",
        "occurrences",
        "cumulative_share",
    )


def rank_name_endings(
    records: DataFrame, rules: RuleSet, top_n: int = TOP_ENDINGS
) -> DataFrame:
    """Rank the ``top_n`` last words of multi-word names and count the rows that retain them after the rules."""
    names = (
        count_normalized_values(records, "entity")
        .filter("contains(plain, ' ')")
        .withColumn("ending", last_word("plain"))
    )
    retains_ending = last_word(F.trim(rules.rewrite("entity", "plain"))) == F.col(
        "ending"
    )
    endings = (
        compute_once(names, {"outlasts_rules": retains_ending})
        .groupBy("ending")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("distinct_names"),
            total("row_count", F.col("outlasts_rules")).alias("rows_left"),
        )
    )
    return (
        endings.orderBy(F.desc("row_count"), "ending")
        .limit(top_n)
        .selectExpr(
            "posexplode(sort_array(collect_list(struct(-row_count, *)))) AS (at, top)"
        )
        .selectExpr(
            "top.ending",
            "at + 1 AS ending_no",
            "top.row_count",
            "top.distinct_names",
            "top.rows_left",
        )
    )


def find_abbreviations(master: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find short/long word pairs that are the only difference between the addresses of confirmed duplicates."""
    pairs = labelled_pairs(
        master.select("id", words("address").alias("words")), reviews, ["words"]
    )
    differences = F.expr(
        "filter(arrays_zip(words_1, words_2), both -> both.words_1 != both.words_2)"
    )
    substitutions = (
        compute_once(
            pairs.filter("size(words_1) = size(words_2)"), {"differences": differences}
        )
        .filter("size(differences) = 1")
        .selectExpr("is_match", "inline(differences) AS (one, other)")
        .filter(
            F.concat("one", "other").rlike(r"\A[A-Z]+\z")
            & (F.length("one") != F.length("other"))
        )
    )
    return (
        substitutions.groupBy(
            F.expr("if(length(one) < length(other), one, other) AS short_word"),
            F.expr("if(length(one) < length(other), other, one) AS long_word"),
        )
        .agg(
            F.expr("count_if(is_match) AS matches"),
            F.expr("count_if(NOT is_match) AS non_matches"),
        )
        .filter(f"matches >= {MIN_CONFIRMED_PAIRS}")
        .withColumn("confidence", F.expr("matches / (matches + non_matches)"))
    )


@job
def address_word_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the words in standardized addresses by frequency to help prioritize new rules."""
    tables = Tables(spark, data_dir)
    return rank_address_words(tables.sources(spread=False), tables.rewrite_rules())


@job
def name_ending_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 most frequent last words of business names and how often they remain after the suffix rules."""
    tables = Tables(spark, data_dir)
    return rank_name_endings(tables.sources(spread=False), tables.rewrite_rules())


@job
def mine_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn missing abbreviation rules from confirmed duplicates whose addresses differ in one word."""
    tables = Tables(spark, data_dir)
    return find_abbreviations(tables.master(), tables.read("pair_reviews"))
