"""Bit-parallel comparison of each text in a tile with all its candidates, using one bit per candidate character."""

from collections.abc import Collection, Iterable

import numpy as np


class PackedTexts:
    """Texts packed into one bit vector. Each is byte-aligned and ends in a zero bit that stops carry propagation."""

    def __init__(self, texts: Collection[str]):
        lengths = np.array([len(text) for text in texts])
        byte_sizes = lengths // 8 + 1
        self._first_bytes = np.cumsum(byte_sizes) - byte_sizes
        self._size = int(byte_sizes.sum())

        bit_offsets = np.arange(8 * self._size) - np.repeat(
            8 * self._first_bytes, 8 * byte_sizes
        )
        code_points = np.full(len(bit_offsets), -1, dtype=np.int32)
        code_points[bit_offsets < np.repeat(lengths, 8 * byte_sizes)] = np.frombuffer(
            "".join(texts).encode("utf-32-le"), "<i4"
        )
        self._where = {
            character: _to_bitmask(code_points == ord(character))
            for character in set().union(*texts)
        }
        self._inside = _to_bitmask(code_points >= 0)
        self._firsts = _to_bitmask(bit_offsets == 0)

    def common_subsequences(self, queries: Collection[str]) -> np.ndarray:
        """Return the longest common subsequence length for each query and packed text (Crochemore et al., 2001)."""
        matched = []
        for query in queries:
            unmatched = self._inside
            for character in query:
                hits = unmatched & self._where.get(character, 0)
                unmatched = ((unmatched + hits) | (unmatched ^ hits)) & self._inside
            matched.append(unmatched ^ self._inside)
        return self._bits_per_text(matched)

    def edit_distances(self, queries: Collection[str]) -> np.ndarray:
        """Return the Levenshtein distance from each query to each packed text (Myers, 1999)."""
        vertical_pos, vertical_neg = zip(*map(self._last_column, queries))
        return (
            self._bits_per_text(vertical_pos)
            - self._bits_per_text(vertical_neg)
            + [[len(query)] for query in queries]
        )

    def _last_column(self, query: str) -> tuple[int, int]:
        """Return bitmasks of the +1 and -1 vertical deltas in the last column of the edit distance matrix."""
        text_mask = self._inside
        vertical_pos, vertical_neg = text_mask, 0
        for character in query:
            match_mask = self._where.get(character, 0)
            diagonal_zero = (
                (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
                | match_mask
                | vertical_neg
            )
            horizontal_pos = (
                vertical_neg | (text_mask ^ (diagonal_zero | vertical_pos))
            ) << 1 | self._firsts
            vertical_pos = (
                (vertical_pos & diagonal_zero) << 1
                | (text_mask ^ (diagonal_zero | horizontal_pos))
            ) & text_mask
            vertical_neg = horizontal_pos & diagonal_zero & text_mask
        return vertical_pos, vertical_neg

    def _bits_per_text(self, bitmasks: Iterable[int]) -> np.ndarray:
        as_bytes = np.frombuffer(
            b"".join(bitmask.to_bytes(self._size, "little") for bitmask in bitmasks),
            np.uint8,
        )
        counts = np.bitwise_count(as_bytes).reshape(-1, self._size)
        return np.add.reduceat(counts, self._first_bytes, axis=1, dtype=np.int32)


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little"), "little")
