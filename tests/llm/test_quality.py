"""Tests for the document quality rules. The low-quality text is synthetic."""

import random
import re
from collections import Counter
from statistics import mean

from orgweave.llm.quality import apply_quality_rules
from orgweave.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    random_sentence,
    with_colliding_columns,
    split_words,
)
from tests.support import as_tuples, assert_same_rows, sample_dir

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "b# ", "\n"], k=size))
        for size in range(0, 90, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "x " * 8,
        "x " * 9,
        (random_sentence(rng, 30_000) + "\n") * 2,
        "line\n" * 30_000,
    ]
    docs_df = documents(spark, texts)
    result_df = apply_quality_rules(
        with_colliding_columns(docs_df.union(docs_df), "kept", "n_words")
    )
    assert_same_rows(
        result_df.select("doc_id", *MEASURES),
        [(i, *reference_measures(text)) for i, text in enumerate(texts)] * 2,
    )
    assert result_df.filter("base_failed AND NOT kept <=> false").isEmpty()
    assert_colliding_columns_preserved(result_df)
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_removes_low_quality_lines_and_rejects_documents_losing_most_words(spark):
    rng = random.Random(2)
    low_quality_lines = [
        "Home | News | Contact us",
        "« Next page »",
        "All rights reserved.",
        "no end",
        "BUY!! NOW!! CHEAP!!",
    ]
    n_lost_words = len(split_words(" ".join(low_quality_lines)))
    cookie_paragraph = (
        f"{random_sentence(rng, 40)} This site uses cookies, as they say."
    )
    bodies = [
        f"{cookie_paragraph}\n\n{random_sentence(rng, 9)} trailing",
        random_sentence(rng, n_lost_words),
        random_sentence(rng, n_lost_words - 1),
    ]
    result_df = apply_quality_rules(
        documents(
            spark,
            [
                "\n".join([*low_quality_lines[:2], body, *low_quality_lines[2:]])
                for body in bodies
            ],
        )
    )
    removal_columns = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "n_lost_words",
    ]
    expected = [
        (body, 2, 1, 2, n_lost_words, is_kept)
        for body, is_kept in zip(bodies, (True, True, False))
    ]
    assert (
        as_tuples(result_df.select("clean_text", *removal_columns, "kept")) == expected
    )


def test_sample_metrics_match_reference_and_verdicts_agree_with_labels(spark):
    docs_df, labels_df = (
        read_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    verdicts_df = quality_verdicts(spark, sample_dir("sf0.01"))
    expected = [
        (row.doc_id, *reference_measures(row.text)) for row in docs_df.collect()
    ]
    assert_same_rows(verdicts_df.select("doc_id", *MEASURES), expected)
    labelled_verdicts = as_tuples(
        verdicts_df.join(labels_df, "doc_id")
        .filter("NOT base_failed")
        .select("kept", "quality")
    )
    assert mean(is_kept for is_kept, is_good in labelled_verdicts if is_good) >= 0.99
    assert mean(is_kept for is_kept, is_good in labelled_verdicts if not is_good) <= 0.1
