"""Tests for tokenization and sequence packing, checked against the underlying tokenizer and a naive packer."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orgweave.llm.packing import tokens
from orgweave.llm.packing.best_two_fit import best_two_fit
from orgweave.llm.packing.sequences import assemble_sequences, pack_documents
from orgweave.llm.packing.tokens import TokenEncoder, default_tokenizer_file
from orgweave.llm.queries import packed_pieces, build_packing_manifest, read_table
from orgweave.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    with_colliding_columns,
)
from tests.support import as_tuples, assert_same_rows, sample_dir

# Synthetic fragments that exercise edge cases in token splitting.
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.1àé北😀\0",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
    "x" * 70,
]


@cache
def tokenizers(name: str = "byte_bpe_50k.json") -> tuple[Tokenizer, TokenEncoder]:
    tokenizer_json = (
        Path(default_tokenizer_file()).with_name(name).read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), TokenEncoder(tokenizer_json)


def assert_encoding_matches_reference(texts: list[str], *name: str) -> None:
    reference, encoder = tokenizers(*name)
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def reference_pack(lengths: list[int], capacity: int) -> list[tuple[int, ...]]:
    remaining = sorted(lengths, reverse=True)
    bins = []
    while remaining:
        current_bin = []
        for length in sorted(remaining, reverse=True):
            if sum(current_bin) + length <= capacity:
                current_bin.append(remaining.pop(remaining.index(length)))
        while len(current_bin) > 1:
            swap_capacity = capacity - sum(current_bin) + min(current_bin)
            pairs = [
                pair
                for pair in combinations(remaining, 2)
                if min(current_bin) < sum(pair) <= swap_capacity
            ]
            if not pairs:
                break
            remaining.append(current_bin.pop(current_bin.index(min(current_bin))))
            current_bin += [
                remaining.pop(remaining.index(length))
                for length in max(pairs, key=lambda pair: (sum(pair), min(pair)))
            ]
        bins.append(tuple(sorted(current_bin)))
    return bins


def assert_valid_packing(
    manifest: list[tuple], rows: list[tuple], capacity: int
) -> int:
    """Assert that the chunks match the input rows and are packed without gaps. Return the number of sequences."""
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizers()[0].encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        chunk_bounds = enumerate(pairwise([0, *range(len(ids), 0, -capacity)[::-1]]))
        expected += [
            (doc_id, i, start, end - start, zlib.crc32(ids[start:end]))
            for i, (start, end) in chunk_bounds
        ]
    assert_same_rows([row[:5] for row in manifest], expected)
    spans_by_sequence = defaultdict(list)
    for *_, length, _, sequence_id, offset in manifest:
        spans_by_sequence[sequence_id].append((offset, length))
    for offsets, lengths in (
        zip(*sorted(spans)) for spans in spans_by_sequence.values()
    ):
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(spans_by_sequence)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    assert_encoding_matches_reference(texts)


def test_handles_cache_eviction_and_other_tokenizer_types(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 2)
    for text in (
        "one two three four",
        "four five one",
        " ".join(f"a{chr(code)}1" for code in range(0x530)),
    ):
        assert_encoding_matches_reference([text])
    assert_encoding_matches_reference(["Lower  Cased Words", ""], "word_bpe_49k.json")


def test_swap_uses_one_fewer_bin_than_greedy_packing():
    assert [
        pattern
        for pattern, count in best_two_fit({4: 2, 3: 4}, 10)
        for _ in range(count)
    ] == [{4: 1, 3: 2}] * 2
    assert (
        sum(count for _, count in best_two_fit({4: 2 * 10**12, 3: 4 * 10**12}, 10))
        == 2 * 10**12
    )


@pytest.mark.parametrize("seed", range(40))
def test_histogram_packing_matches_reference(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 61), rng.randint(1, 12)), k=90)
    bin_patterns = best_two_fit(Counter(lengths), 60)
    bins = [
        tuple(sorted(pattern.elements()))
        for pattern, count in bin_patterns
        for _ in range(count)
    ]
    assert bins == reference_pack(lengths, 60)


def test_handles_edge_case_long_and_duplicate_rows(spark):
    boundary_texts = [" a" * (size - 1) for size in (63, 64, 65, 128)]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                random_sentence(random.Random(1), 20_000),
            ]
        )
    ]
    rows += [(None, "no id"), *[(7, "same")] * 200]
    chunks = pack_documents(
        with_colliding_columns(
            create_local_df(spark, rows, "doc_id long, text string")
        ),
        capacity=64,
    )
    num_sequences = assert_valid_packing(
        as_tuples(build_packing_manifest(chunks)), rows, 64
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(chunks).collect()
    }
    assert len(sequences) == num_sequences
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks.collect()
    )
    assert pack_documents(documents(spark, [])).count() == 0


def test_packs_sample_data_within_one_sequence_of_lower_bound(spark):
    rows = as_tuples(
        read_table(spark, sample_dir("sf0.01"), "documents").select("doc_id", "text")
    )
    manifest = as_tuples(packed_pieces(spark, sample_dir("sf0.01")))
    assert (
        assert_valid_packing(manifest, rows, 2048)
        < sum(row[3] for row in manifest) / 2048 + 2
    )
