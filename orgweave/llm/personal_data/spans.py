"""Detect personal data using patterns for fixed formats and a skip-chain conditional random field (CRF) for the rest.

The CRF tags names, secrets, usernames, identity numbers and street addresses. It passes messages between adjacent
tokens and between repeats of a token, so a name that is clear from context once is detected wherever it recurs.
Documents are processed independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.llm.columns import let, text_or_empty
from orgweave.llm.personal_data.patterns import PATTERN_KINDS, Span, find_pattern_spans
from orgweave.llm.personal_data.primer import generate_synthetic_examples
from orgweave.llm.personal_data.random_field import RandomField, fit_random_field
from orgweave.llm.personal_data.skip_chain import (
    FEATURE_COUNT,
    TokenGraph,
    build_token_graph,
)
from orgweave.llm.words import make_text_udf

TAGGED_KINDS = ("name", "secret", "username", "id", "address")
KINDS = PATTERN_KINDS + TAGGED_KINDS
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_LABELS = (None, *TAGGED_KINDS)
_SPAN_SORT_FIELDS = ("start", "end", "kind")


def find_personal_data(docs: DataFrame, tagger: RandomField | None = None) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of the personal data anywhere in ``text``.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are ordered by kind as in `KINDS`,
    then by start. Every pattern match is reported, even if kinds overlap; tagger spans are reported only where they
    overlap no match. A null or empty text has no spans. Rows are processed independently, in roughly linear time in
    the text length, so duplicate rows are preserved and empty input gives empty output. An existing ``spans`` column
    is overwritten, and all other columns pass through.
    """
    tagger = tagger or default_tagger()
    return docs.withColumn(
        "spans",
        make_text_udf(lambda texts: detect_spans(texts, tagger), SPANS_TYPE)("text"),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans share one placeholder."""

    def make_state(parts: Column, position: Column) -> Column:
        return F.struct(parts.alias("parts"), position.alias("position"))

    def mask_span(acc: Column, span: Column) -> Column:
        prefix = F.substring(text, acc["position"] + 1, span["start"] - acc["position"])
        masked_part = F.when(
            span["start"] >= acc["position"],
            F.format_string("%s[%S]", prefix, span["kind"]),
        )
        return make_state(
            F.array_append(acc["parts"], masked_part),
            F.greatest(acc["position"], span["end"]),
        )

    sorted_spans = F.sort_array(
        F.transform(
            spans,
            lambda span: F.struct(
                *[span[name].alias(name) for name in _SPAN_SORT_FIELDS]
            ),
        )
    )
    final_state = F.aggregate(
        sorted_spans, make_state(F.array().cast("array<string>"), F.lit(0)), mask_span
    )
    return let(
        final_state,
        lambda acc: F.concat(
            F.array_join(acc["parts"], ""), F.substr(text, acc["position"] + 1)
        ),
    )


def fit_tagger(annotated_docs: DataFrame, max_examples: int = 2_000) -> RandomField:
    """Fit a tagger on the synthetic examples plus up to ``max_examples`` rows of ``text`` and ``spans``, sampled by hash.

    Null ``spans`` are treated as empty, and spans of pattern-detected kinds are ignored.
    """
    sample = (
        annotated_docs.select(text_or_empty().alias("text"), "spans")
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    return _fit(
        [
            *generate_synthetic_examples(),
            *((text, spans or []) for text, spans in sample.collect()),
        ]
    )


@cache
def default_tagger() -> RandomField:
    """Return the tagger trained on synthetic examples only. Fitting takes a few seconds, once per process."""
    return _fit(generate_synthetic_examples())


def detect_spans(texts: list[str], tagger: RandomField) -> list[list[Span]]:
    """Return the personal data spans for each text."""
    spans_by_text = [find_pattern_spans(text) for text in texts]
    nodes = build_token_graph(texts)
    labels = tagger.marginals(nodes.graph).argmax(axis=0)
    for _, node_slice in _align_spans_to_nodes(spans_by_text, nodes):
        labels[node_slice] = 0
    continues_span = nodes.runs_on & (labels == np.roll(labels, 1))
    start_nodes = np.flatnonzero((labels > 0) & ~continues_span)
    end_nodes = np.flatnonzero((labels > 0) & ~np.roll(continues_span, -1))
    tagged_spans = zip(
        *(
            values.tolist()
            for values in (
                labels[start_nodes],
                nodes.starts[start_nodes],
                nodes.ends[end_nodes],
            )
        )
    )
    for text_id, (label, start, end) in sorted(
        zip(nodes.owners[start_nodes].tolist(), tagged_spans)
    ):
        spans_by_text[text_id].append((_LABELS[label], start, end))
    return spans_by_text


def _fit(examples: Sequence[tuple[str, Sequence[Span]]]) -> RandomField:
    texts, spans_by_text = zip(*examples)
    nodes = build_token_graph(list(texts))
    labels = np.zeros(len(nodes.owners), int)
    for kind, node_slice in _align_spans_to_nodes(spans_by_text, nodes):
        labels[node_slice] = _LABELS.index(kind) if kind in TAGGED_KINDS else 0
    return fit_random_field(nodes.graph, labels, len(_LABELS), FEATURE_COUNT)


def _align_spans_to_nodes(
    spans_by_text: Sequence[Sequence[Span]], nodes: TokenGraph
) -> Iterator[tuple[str, slice]]:
    """Yield each span's kind and the slice of nodes it overlaps."""
    for text_id, spans in enumerate(spans_by_text):
        if spans:
            low, high = np.searchsorted(nodes.owners, [text_id, text_id + 1])
            for kind, start, end in spans:
                first = np.searchsorted(nodes.ends[low:high], start, side="right")
                yield kind, slice(
                    low + first, low + np.searchsorted(nodes.starts[low:high], end)
                )
