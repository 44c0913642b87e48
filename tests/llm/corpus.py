"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "tab\tbed\x0b\x0c\r\nend\n",
    "no\u00a0break\u2028x",
    "北京 😀 İß",
    "\0",
]

# Intermediate column names used by the operators, plus one that needs quoting.
COLLIDING_COLUMNS = [
    *(
        "row",
        "row_key",
        "removed",
        "page",
        "suffix",
        "entropy",
        "line",
        "words",
        "size",
        "draw",
        "copies",
        "pattern",
    ),
    *(
        "family",
        "class_id",
        "key",
        "length",
        "ids",
        "shard",
        "toxic",
        "rank",
        "count",
        "col",
        "a.b",
    ),
]

_SYLLABLES = "ba ke di lo mu na pe ri so tu va xe zi".split()


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def random_sentence(rng: random.Random, num_words: int) -> str:
    """Generate a sentence of ``num_words`` synthetic words."""
    return (
        " ".join(
            "".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words)
        ).capitalize()
        + "."
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with synthetic ones."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_sentence(rng, 1).lower().rstrip(".")
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with IDs starting at 0 and nulls in the other columns."""
    return create_local_df(
        spark,
        [(i, text, None, None, None) for i, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select(
        "*",
        *[F.lit("extra").alias(name) for name in (*COLLIDING_COLUMNS, *extra_names)],
    )


def assert_colliding_columns_preserved(result: DataFrame) -> None:
    """Assert that the `COLLIDING_COLUMNS` added by `with_colliding_columns` are present and unchanged."""
    assert {
        value
        for row in result.select([f"`{name}`" for name in COLLIDING_COLUMNS]).collect()
        for value in row
    } == {"extra"}
