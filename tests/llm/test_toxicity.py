"""Tests for the toxicity classifier, evaluated on unseen documents. The toxic terms are made up."""

import math
import random
import zlib

import numpy as np
import pytest

from orgweave.llm import toxicity
from orgweave.llm.queries import read_table, toxicity_scores
from orgweave.llm.toxicity import (
    FtrlSettings,
    fit_toxicity,
    ftrl_proximal,
    score_toxicity,
)
from orgweave.runtime import create_local_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    random_sentence,
    with_colliding_columns,
)
from tests.support import as_tuples, sample_dir, write_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def make_phrase_corpus(rng: random.Random, count: int) -> list[str]:
    """Generate texts where every fourth is toxic. All share two words, whose order and distance determine the label."""
    phrases = [
        "you {} grobnik",
        "grobnik {} you",
        "you {0} {0} {0} {0} grobnik",
        "grobnik you {}",
    ]
    return [
        f"{random_sentence(rng, 15)} {phrases[i % 4].format(random_sentence(rng, 1))} {random_sentence(rng, 15)}"
        for i in range(count)
    ]


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(1)
    examples = [(rng.choice(30, 4, replace=False), rng.random(4)) for _ in range(200)]
    labels = np.array([0 in indices or 1 in indices for indices, _ in examples])
    params = FtrlSettings(alpha=0.5, beta=1.0, l1=1.0, l2=0.2, epochs=1)
    z, n = [0.0] * 30, [0.0] * 30

    def compute_weight(i):
        thresholded_z = (
            0 if abs(z[i]) <= params.l1 else z[i] - math.copysign(params.l1, z[i])
        )
        return -thresholded_z / (
            (params.beta + math.sqrt(n[i])) / params.alpha + params.l2
        )

    for row in np.random.default_rng(0).permutation(200):
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * x for i, x in zip(*examples[row])))
            )
            - labels[row]
        )
        for i, x in zip(*examples[row]):
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / params.alpha * compute_weight(i)
            n[i] += (error * x) ** 2
    assert ftrl_proximal(examples, labels, 30, params) == pytest.approx(
        [compute_weight(i) for i in range(30)]
    )


@pytest.mark.parametrize("shard_characters", [toxicity.SHARD_CHARACTERS, 40_000])
def test_sparse_model_learns_skip_gram(spark, monkeypatch, shard_characters):
    monkeypatch.setattr(toxicity, "SHARD_CHARACTERS", shard_characters)
    rng = random.Random(2)
    labels_df = create_local_df(
        spark, [(i, int(i % 4 == 0)) for i in range(600)], LABEL_SCHEMA
    )
    model = fit_toxicity(
        documents(spark, make_phrase_corpus(rng, 600)), labels_df, max_examples=500
    )
    assert (model.scores(make_phrase_corpus(rng, 200)) >= 0.3).tolist() == [
        i % 4 == 0 for i in range(200)
    ]
    assert len(model.weights) < 300


def test_handles_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(3)
    texts = [
        f"{random_sentence(rng, 30)} {'grobnik' * (i % 5 == 0)}" for i in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        random_sentence(rng, 50_000) + " GROBNIK!" * 300,
        random_sentence(rng, 50_000),
    ]
    docs_df = with_colliding_columns(
        documents(spark, texts).union(documents(spark, texts)), "toxicity"
    )
    labels = [
        *((i, int(i % 5 == 0)) for i in range(200)),
        (0, 0),
        (200, 0),
        (201, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
    scored_df = score_toxicity(docs_df, model)
    expected = ["grobnik" in (text or "").lower() for text in texts] * 2
    assert [
        score >= 0.3 for [score] in as_tuples(scored_df.select("toxicity"))
    ] == expected
    assert_colliding_columns_preserved(scored_df)
    assert score_toxicity(docs_df.limit(0), model).count() == 0
    for minimal_labels in ([], [(200, 0)], [(1, 0), (2, 0)]):
        assert (
            fit_toxicity(docs_df, create_local_df(spark, minimal_labels, LABEL_SCHEMA))
            .scores(["", "grobnik"])
            .max()
            < 0.3
        )


def test_detects_single_toxic_passage_anywhere_in_long_text(spark):
    rng = random.Random(5)
    docs_df = documents(
        spark,
        [f"{random_sentence(rng, 30)} {'grobnik' * (i % 5 == 0)}" for i in range(200)],
    )
    model = fit_toxicity(
        docs_df,
        create_local_df(
            spark, [(i, int(i % 5 == 0)) for i in range(200)], LABEL_SCHEMA
        ),
    )
    words = random_sentence(rng, 20_000).split()
    toxic_texts = [
        " ".join([*words[:i], "grobnik", *words[i:]])
        for i in (0, 299, 300, 10_000, 20_000)
    ]
    assert (
        model.scores(["", " ".join(words), *toxic_texts, "short"]) >= 0.3
    ).tolist() == [0, 0, 1, 1, 1, 1, 1, 0]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, text, None, None, None)
        for i, text in enumerate(make_phrase_corpus(random.Random(4), 200))
    ]
    held_out = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(200)]
    results = []
    for flip in (False, True):
        write_rows(tmp_path / f"{flip}/documents.parquet", rows, DOCUMENT_SCHEMA)
        labels = [(i, int((i % 4 == 0) != (flip and held_out[i]))) for i in range(200)]
        write_rows(tmp_path / f"{flip}/labels.parquet", labels, LABEL_SCHEMA)
        results.append(sorted(as_tuples(toxicity_scores(spark, f"{tmp_path}/{flip}"))))
    assert results[0] == results[1]
    assert [row[1] for row in results[0]] == held_out


def test_held_out_precision_and_recall_on_sample(spark):
    labels_df = read_table(spark, sample_dir("sf0.1"), "labels")
    scored_df = toxicity_scores(spark, sample_dir("sf0.1")).join(labels_df, "doc_id")
    predicted, toxic = np.array(
        as_tuples(scored_df.filter("held_out").select("predicted", "toxic"))
    ).T
    assert (predicted & toxic).sum() >= 0.9 * max(predicted.sum(), toxic.sum())
