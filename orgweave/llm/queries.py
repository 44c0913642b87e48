"""Queries that run each corpus operator with production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.llm.extraction.main_text import extract_main_text, fit_block_weights
from orgweave.llm.line_templates import drop_template_lines
from orgweave.llm.mixing import MixResult, mix_sources
from orgweave.llm.near_duplicates.classes import cluster_near_duplicates
from orgweave.llm.packing.sequences import pack_documents
from orgweave.llm.personal_data.patterns import PATTERN_KINDS
from orgweave.llm.personal_data.spans import find_personal_data
from orgweave.llm.quality import apply_quality_rules
from orgweave.llm.search.top_k import quantize, top_k_by_inner_product
from orgweave.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from orgweave.llm.urls.filters import (
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from orgweave.sources.files import get_path_status

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# Mixing weights, assigned cyclically to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
QUERY_ID_STEP = 100

# Below this many Parquet bytes per core, a table has too few row groups to keep every core busy.
_SCAN_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it across all cores if it is too small to split."""
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        get_path_status(spark, f"{data_dir}/{name}.parquet").size
        < n_cores * _SCAN_BYTES_PER_CORE
    )
    return df.repartition(n_cores) if is_small else df


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts by kind, a hash of the matches, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def texts_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and return the cleaned text and the dropped templates."""
    cleaned_df = drop_template_lines(read_texts(spark, data_dir))
    n_dropped_lines = F.size("dropped_templates").cast("long").alias("n_dropped_lines")
    return cleaned_df.select("doc_id", "text", n_dropped_lines, "dropped_templates")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_texts(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_block_weights(pages))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document piece."""
    return build_packing_manifest(pack_documents(read_texts(spark, data_dir)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, along with its quality metrics."""
    quality_df = apply_quality_rules(read_texts(spark, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removal_cols = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "n_lost_words",
    ]
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", *removal_cols
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster representative."""
    return cluster_near_duplicates(read_texts(spark, data_dir)).withColumn(
        "kept", F.expr("doc_id = class_id")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a tree model trained on host keyword labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(
        pages, URL_RULES, fit_url_model(label_by_host_words(pages))
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by quantised inner product for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix takes from each document, along with its source's size and target."""
    mix = build_weighted_mix(read_texts(spark, data_dir))
    targets = F.broadcast(mix.targets)
    return mix.selection.join(
        targets, F.col("sources")[0].eqNullSafe(targets["source"])
    ).select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    docs = read_texts(spark, data_dir)
    scored_df = score_toxicity(docs, train_toxicity_model(docs, data_dir), "score")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding the 25% holdout set."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def build_weighted_mix(docs: DataFrame) -> MixResult:
    """Build a mix with the same total word count as ``docs``, allocated across ``source`` values by `SOURCE_WEIGHTS`."""
    return mix_sources(docs, F.array("source"), lambda names: cycle(SOURCE_WEIGHTS))


def build_packing_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's position, a checksum of its token ids, and any ``extra_cols``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        *extra_cols,
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
