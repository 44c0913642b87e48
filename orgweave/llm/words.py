"""Vectorized tokenization and word hashing over batches of texts, for use in Python workers."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from orgweave.llm.arrays import GOLDEN_GAMMA, counts_to_offsets, splitmix64
from orgweave.runtime import arrow_schema

WHITE_SPACE = " \t\n\v\f\r"

# Approximate amount of text processed at a time, sized so the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18
_BYTES_PER_ROW = 1024


def build_character_table(func, dtype: type) -> np.ndarray:
    """Build a lookup table of ``func`` for each character below U+10000. Higher code points use the last entry."""
    return np.fromiter(map(func, map(chr, range(1 << 16))), dtype)


NOT_WHITE_SPACE = build_character_table(lambda char: char not in WHITE_SPACE, bool)
LETTERS_AND_DIGITS = build_character_table(str.isalnum, bool)
_CASE_BITS = build_character_table(
    lambda char: ord(char) ^ ord(char.lower()[0]), np.uint16
)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of ``texts``, each at most ``max_bytes`` excluding its first text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def make_text_udf(
    batch_func: Callable[[list[str]], Sequence], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over a text column. ``batch_func`` takes a list of full texts and returns one value each."""
    [arrow_type] = arrow_schema(f"result {result_type}").types

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(batch_func(as_strings(texts[text_slice])), arrow_type)
            for text_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, result_type)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array with a newline before and after each text, and the texts' start offsets."""
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    return (
        codes,
        counts_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1,
    )


class Words:
    """Word spans in the output of `to_code_points`: offsets (``starts``, ``ends``) and text indices (``owners``)."""

    def __init__(
        self, codes: np.ndarray, text_starts: np.ndarray, is_word_char: np.ndarray
    ):
        self.codes = codes
        self.borders = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts, self.ends = self.borders[::2], self.borders[1::2]
        self.per_text = np.diff(np.searchsorted(self.starts, text_starts))
        self.owners = np.repeat(np.arange(len(self.per_text)), self.per_text)

    @classmethod
    def of(cls, texts: Sequence[str], word_char_table: np.ndarray) -> "Words":
        """Tokenize ``texts`` using a lookup table of word characters from `build_character_table`."""
        codes, text_starts = to_code_points(texts)
        return cls(codes, text_starts, word_char_table.take(codes, mode="clip"))

    def hashes(self, *stem_lengths: int | np.ndarray) -> list[np.ndarray]:
        """Return 64-bit hashes of the lowercased words: one array for full words, then one per stem length."""
        powers = np.cumprod(np.full(len(self.codes), GOLDEN_GAMMA))
        lowercased = self.codes ^ _CASE_BITS.take(self.codes, mode="clip")
        prefix_sums = np.cumsum((lowercased + 1) * powers)
        start_sums = prefix_sums[self.starts - 1]
        # Cancel the powers contributed by preceding characters so a word's hash is independent of its position.
        inverse_powers = powers[-self.starts] * np.uint64(
            pow(int(GOLDEN_GAMMA), -len(powers), 1 << 64)
        )
        end_offsets = [
            self.ends,
            *(np.minimum(self.ends, self.starts + length) for length in stem_lengths),
        ]
        return [
            splitmix64((prefix_sums[ends - 1] - start_sums) * inverse_powers)
            for ends in end_offsets
        ]
