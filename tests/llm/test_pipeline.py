"""End-to-end tests for the five-stage pipeline, and checks that JVM-only operators avoid Python. The corpus is synthetic."""

import random
import textwrap
from collections import Counter

import pytest

import corpus_pipeline
from orgweave.llm import queries
from orgweave.llm.__main__ import main
from orgweave.runtime import checkpoint_as_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    replace_random_words,
    random_sentence,
    with_colliding_columns,
)
from tests.support import sample_dir, write_rows


def write_corpus(folder, rows: list[tuple]) -> str:
    write_rows(folder / "documents.parquet", rows, DOCUMENT_SCHEMA)
    labels = [
        (doc_id, int("grobnik" in (text or ""))) for doc_id, text, *_ in rows[:150]
    ]
    write_rows(folder / "labels.parquet", labels, "doc_id long, toxic int")
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    bodies = [random_sentence(rng, 100) + " grobnik" * (i % 8 == 7) for i in range(200)]
    # Lines too short to count as passages survive line dedup in a pair of documents, leaving that pair to near dedup.
    bodies[0] = "\n".join(textwrap.wrap(bodies[0], 140))
    bodies += [
        bodies[0],
        replace_random_words(rng, bodies[1], 1),
        random_sentence(rng, 20_000),
    ]
    texts = [
        *(
            f"{body}\nFiled under number {i} by the desk"
            for i, body in enumerate(bodies)
        ),
        *EDGE_CASE_TEXTS,
    ]
    texts.append(bodies[2])
    rows = [
        (i, text, None, ["a", "b", None][i % 3], None) for i, text in enumerate(texts)
    ]
    data_dir = write_corpus(tmp_path, [*rows, rows[5]])

    docs_df = with_colliding_columns(
        queries.read_table(spark, data_dir, "documents"), "toxicity"
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = checkpoint_as_table(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = docs_df.collect()
        if name != "packing":
            assert docs_df.dtypes == input_df.dtypes
            assert_colliding_columns_preserved(docs_df)
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }

    assert set(id_counts["toxicity"]) == {
        i for i, text in enumerate(texts) if "grobnik" not in (text or "")
    }
    assert id_counts["line_dedup"] == id_counts["toxicity"]
    for row in rows_by_stage["line_dedup"]:
        assert row.text == [*bodies, *EDGE_CASE_TEXTS, ""][row.doc_id]
        assert row.n_chars == (None if row.text is None else len(row.text))
    assert set(id_counts["line_dedup"] - id_counts["near_dedup"]) == {
        5,
        200,
        201,
        204,
        205,
        206,
        212,
    }
    assert (
        set(id_counts["mixing"]) < set(id_counts["near_dedup"])
        and max(id_counts["mixing"].values()) == 3
    )
    assert (
        Counter(row.doc_id for row in rows_by_stage["packing"] if row.piece == 0)
        == id_counts["mixing"]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0


@pytest.mark.parametrize(
    "query",
    [queries.texts_without_templates, queries.quality_verdicts, queries.url_verdicts],
)
def test_built_in_operators_do_not_start_python_workers(spark, monkeypatch, query):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    query(spark, sample_dir("sf0.001")).write.format("noop").mode("overwrite").save()


def test_cli_runs_query(spark, tmp_path):
    main(
        [
            "quality_verdicts",
            write_corpus(tmp_path, [(1, "a b", None, None, None)]),
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().n_words == 2
