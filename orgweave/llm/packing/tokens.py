"""Tokenise documents and split their token ids into pieces."""

import json
import os
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orgweave.llm.arrays import expand_runs, counts_to_offsets
from orgweave.llm.columns import text_or_empty
from orgweave.llm.words import iter_text_slices
from orgweave.runtime import arrow_schema

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# A task clears its cache of encoded words once it exceeds this size.
MAX_REMEMBERED_WORDS = 1_000_000
_SLICE_BYTES = 4 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Short words in Latin, Greek or Cyrillic letters. Their character classes are the same in every Unicode version.
_SIMPLE_WORD_PATTERN = r"^[\x{0}-\x{52F}]{0,64}$"
# The pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def default_tokenizer_file() -> str:
    """Return the path of the 50,000-token byte-level vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split it into pieces of ``max_length``; the first may be shorter.

    ``start`` is the piece's token offset in the document, and ``ids`` holds its token ids as little-endian 32-bit
    integers. ``tokenizer_file`` uses the ``tokenizers`` library format and only needs to be readable on the driver.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = arrow_schema(PIECE_SCHEMA)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TokenEncoder(tokenizer_json.value)
            for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][text_slice])
                ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
                sizes = np.diff(offsets) + 1
                doc_idx, piece_idx = expand_runs(-(-sizes // max_length))
                end = (sizes[doc_idx] - 1) % max_length + 1 + piece_idx * max_length
                length = np.minimum(end, max_length)
                buffers = [
                    None,
                    pa.py_buffer(
                        (counts_to_offsets(length) * ids.itemsize).astype(np.int32)
                    ),
                    pa.py_buffer(ids),
                ]
                binary_ids = pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers)
                columns = [
                    batch["doc_id"][text_slice].take(doc_idx),
                    piece_idx.astype(np.int32),
                    end - length,
                    length,
                    binary_ids,
                ]
                yield pa.record_batch(columns, schema=schema)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA)


class TokenEncoder:
    """A faster encoder that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    A plain byte-level tokenizer never merges across word boundaries, so each distinct word is encoded once and
    cached. Simple words are encoded by ``tiktoken``, loaded with the same vocabulary, and the rest by
    ``tokenizers``. Other tokenizer types fall back to encoding whole texts with ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._general = None
        spec = json.loads(tokenizer_json)
        self._added = [token["content"] for token in spec["added_tokens"]]
        self._quick = (
            _to_tiktoken_encoding(spec["model"]["vocab"])
            if _is_plain_byte_level(spec)
            else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Texts must not be null."""
        if self._quick is None:
            encoded = pa.array(
                self._encode_generally(texts.to_pylist()), _TOKEN_IDS_TYPE
            )
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words, word_offsets = _split_at_word_ends(texts.cast(pa.large_string()))
        words = words.dictionary_encode()
        cache_idx = self._remember(words.dictionary)
        encoded = self._ids.take(cache_idx[words.indices.to_numpy()])
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[word_offsets]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any that are missing."""
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        is_simple = pc.match_substring_regex(words.take(misses), _SIMPLE_WORD_PATTERN)
        for token in self._added:
            is_simple = pc.and_not(
                is_simple, pc.match_substring(words.take(misses), token)
            )
        is_simple = is_simple.to_numpy(zero_copy_only=False)
        simple_idx = misses[is_simple]
        fallback_idx = misses[~is_simple]

        fast_path_ids = map(
            self._quick.encode_ordinary, words.take(simple_idx).to_pylist()
        )
        ids = [
            *(pa.array(batch, _TOKEN_IDS_TYPE) for batch in batched(fast_path_ids, 500))
        ]
        ids.append(
            pa.array(
                self._encode_generally(words.take(fallback_idx).to_pylist()),
                _TOKEN_IDS_TYPE,
            )
        )
        misses = np.concatenate([simple_idx, fallback_idx])
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._words, self._ids = pa.concat_arrays(
            [self._words, words.take(misses)]
        ), pa.concat_arrays([self._ids, *ids])
        return cache_idx

    def _encode_generally(self, texts: list[str]) -> list[list[int]]:
        if texts and self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return [
            self._general.encode(text, add_special_tokens=False).ids for text in texts
        ]


def _is_plain_byte_level(spec: dict) -> bool:
    """Check for standard byte-level pre-tokenization and BPE merges with consecutive ids starting at 256."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in spec["added_tokens"]
        )
        and model["type"] == "BPE"
        and all(
            model["vocab"].get("".join(pair)) == rank
            for rank, pair in enumerate(model["merges"], 256)
        )
    )


def _to_tiktoken_encoding(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    """Convert a byte-level vocabulary to a ``tiktoken`` encoding.

    These vocabularies represent visible bytes as their Latin-1 characters and the rest as code points from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 256))
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "corpus",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _split_at_word_ends(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a space or newline follows a visible character. Return the words and per-text word offsets."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    raw = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    # Visible ASCII, or the last byte of a two-byte character from U+00C0 on. Skipping other splits only costs speed.
    ends_visible = (raw > 0x20) & (raw < 0x7F)
    ends_visible[1:] |= (raw[:-1] >= 0xC3) & (raw[:-1] <= 0xDF)
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & ((raw[1:] == 0x20) | (raw[1:] == 0x0A))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(raw)],
    )
    return words, np.searchsorted(boundaries, offsets)
