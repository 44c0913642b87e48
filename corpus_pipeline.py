"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve the input columns, including extra ones, and empty input yields empty output.
Every stage processes full texts of any length and accepts nulls in any column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.llm.line_templates import drop_template_lines
from orgweave.llm.near_duplicates.classes import drop_near_duplicates
from orgweave.llm.packing.sequences import pack_documents
from orgweave.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_manifest,
    read_texts,
    train_toxicity_model,
    build_weighted_mix,
)
from orgweave.llm.toxicity import score_toxicity
from orgweave.runtime import checkpoint_as_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    wrapped_df = docs.select("text", F.struct("*").alias("row"))
    return (
        score_toxicity(wrapped_df, train_toxicity_model(docs, sf_dir))
        .filter(F.col("toxicity") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines from each text and recompute ``n_chars``. All rows are kept; null text stays null."""
    cleaned_df = drop_template_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return cleaned_df.select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate cluster.

    Null and empty texts form a single cluster. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source reaches its target share of the word count.

    A document sampled twice yields two identical rows. Null is a separate source; texts with no words are dropped.
    """
    return build_weighted_mix(docs).documents


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, into sequences of 2,048 token IDs. Null text yields only the EOS token."""
    return build_packing_manifest(pack_documents(docs), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_template_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet on shared storage."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_as_table(stage(spark, docs, sf_dir))
    return docs
