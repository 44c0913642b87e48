"""Tests for PII detection and masking. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orgweave.llm.personal_data.patterns import PATTERN_KINDS, find_pattern_spans
from orgweave.llm.personal_data.primer import generate_synthetic_examples
from orgweave.llm.personal_data.random_field import Edges, Graph, RandomField
from orgweave.llm.personal_data.spans import (
    SPANS_TYPE,
    default_tagger,
    find_personal_data,
    fit_tagger,
    mask_spans,
    detect_spans,
)
from orgweave.llm.queries import personal_data_report, read_table
from orgweave.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import as_tuples, sample_dir


def reference_matches(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_pii(text: str, tagger: RandomField | None = None) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in detect_spans([text], tagger or default_tagger())[0]
    ]


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (0😀",
                "x@y.z",
                "1.2.",
                "255",
                "256",
                "+1 555",
                "4111 1111",
                "1111 1111",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == reference_matches("".join(parts))


def test_belief_propagation_gives_exact_marginals_on_tree():
    rng = np.random.default_rng(1)
    field = RandomField(rng.normal(size=(3, 5)), rng.normal(size=(2, 3, 3)))
    edges_by_type = [[(0, 1), (1, 2)], [(1, 3), (3, 4)]]
    graph = Graph(
        np.arange(5)[None],
        [Edges(*np.array(pairs).T, np.ones(2)) for pairs in edges_by_type],
    )
    exact = np.zeros((3, 5))
    for labels in product(range(3), repeat=5):
        edge_score = sum(
            weights[labels[a], labels[b]]
            for weights, pairs in zip(field.edge_weights, edges_by_type)
            for a, b in pairs
        )
        exact[labels, range(5)] += np.exp(
            field.node_weights[labels, range(5)].sum() + edge_score
        )
    assert field.marginals(graph) == pytest.approx(exact / exact.sum(axis=0), abs=1e-5)


def test_skip_edges_propagate_name_tag_to_all_mentions():
    mentions = (
        "Later Okafor left. " + "The river was cold. " * 500 + "OKAFOR's car stayed."
    )
    text_with_cue = mentions + " We thank Dr. Okafor."
    text_without_cue = mentions + " Call the Dr! Okafor is a town."
    assert detect_pii(mentions) == detect_pii(text_without_cue) == []
    assert detect_pii(text_with_cue) == [
        ("name", "Okafor"),
        ("name", "OKAFOR"),
        ("name", "Okafor"),
    ]
    assert detect_pii("We met the Okafors there. Ask Dr. Okafor.") == [
        ("name", "Okafors"),
        ("name", "Okafor"),
    ]
    assert detect_spans([text_with_cue, mentions], default_tagger())[1] == []

    node_weights, edge_weights = default_tagger()
    linear_chain_tagger = RandomField(
        node_weights, edge_weights * np.array([1, 0])[:, None, None]
    )
    spans_with_cue, spans_without_cue = map(
        set, detect_spans([text_with_cue, text_without_cue], linear_chain_tagger)
    )
    assert all(
        start > len(mentions) for _, start, _ in spans_with_cue ^ spans_without_cue
    )


@pytest.mark.parametrize(
    ("cue", "kind", "word"),
    [
        ("username: ", "username", "jdoe"),
        ("Follow @", "username", "john.smith"),
        ("password=", "secret", "swordfish"),
    ],
)
def test_detects_all_mentions_of_lowercase_usernames_and_secrets(cue, kind, word):
    before = f"We saw {word} there.\n"
    after = "The river was cold. " * 500 + f"Then {word} came up, so try {word}."
    assert detect_pii(before + after) == []
    assert detect_pii(f"{before}{cue}{word}\n{after}") == [(kind, word)] * 4


def test_ignores_lowercase_repeats_of_common_words():
    assert (
        detect_pii(
            "Read the user guide. The guide says the key is under the mat, under a stone."
        )
        == []
    )
    assert detect_pii("We thank Dr. Brown for the brown coat.") == [("name", "Brown")]


def test_tags_each_pii_kind_without_false_positives_on_cue_words():
    text = "My name is Zoe Quinn, of 12 Baker Street. SSN 123-45-6789, password: hunter2. Follow @zoeq. Try hunter2."
    assert detect_pii(text) == [
        *[("name", "Zoe Quinn"), ("secret", "hunter2"), ("secret", "hunter2")],
        *[("username", "zoeq"), ("id", "123-45-6789"), ("address", "12 Baker Street")],
    ]
    text_without_pii = "The key is under the mat. The user was glad. She said so. Thanks. Apache License, Version 2."
    assert detect_pii(text_without_pii) == []


def test_precision_and_recall_on_unseen_examples():
    texts, true_spans = zip(*generate_synthetic_examples(100, seed=7))
    predicted_spans = detect_spans(list(texts), default_tagger())
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predicted_spans, true_spans)
    )
    assert true_positives >= 0.9 * max(
        sum(map(len, predicted_spans)), sum(map(len, true_spans))
    )


def test_tagger_learns_from_custom_annotations(spark):
    text = "see the user guide now"
    rows = [(text, [("username", 13, 18)])] * 300 + [(None, None)]
    annotated_df = create_local_df(spark, rows, f"text string, spans {SPANS_TYPE}")
    assert detect_pii(text) == []
    assert detect_pii(text, fit_tagger(annotated_df)) == [("username", "guide")]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200_000 + " @",
        "7" * 200_000 + ".1.1.1",
        "😀 word " * 50_000 + "a@b.example",
    ]
    docs_df = documents(spark, texts)
    result_df = find_personal_data(
        with_colliding_columns(docs_df.union(docs_df), "spans")
    )
    expected = [[]] * (len(texts) - 1) + [[("email", 350_000, 350_011)]]
    assert [
        [tuple(span) for span in row.spans] for row in result_df.collect()
    ] == expected * 2
    assert_colliding_columns_preserved(result_df)
    assert find_personal_data(documents(spark, [])).count() == 0


def test_masks_overlapping_spans_with_single_placeholder(spark):
    docs_df = find_personal_data(
        documents(spark, ["😀 Dr. Wu: a@10.0.0.1, ask Wu", "plain", None])
    )
    assert as_tuples(docs_df.select(mask_spans(F.col("text"), F.col("spans")))) == [
        ("😀 Dr. [NAME]: [EMAIL], ask [NAME]",),
        ("plain",),
        (None,),
    ]


def test_sample_report_contains_only_pattern_matches_and_credentials(spark):
    expected = []
    for doc_id, text in as_tuples(
        read_table(spark, sample_dir("sf0.01"), "documents").select("doc_id", "text")
    ):
        base_spans = reference_matches(text)
        secret_spans = [
            ("secret", *match.span(1))
            for match in re.finditer(r'(?i)token = "(\w+)"', text)
        ]
        serialized_base, serialized_all = (
            ",".join(":".join(map(str, span)) for span in spans)
            for spans in (base_spans, base_spans + secret_spans)
        )
        counts = [sum(span[0] == kind for span in base_spans) for kind in PATTERN_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_base.encode()).hexdigest(),
                serialized_all,
            )
        )
    assert sorted(
        as_tuples(personal_data_report(spark, sample_dir("sf0.01")))
    ) == sorted(expected)
