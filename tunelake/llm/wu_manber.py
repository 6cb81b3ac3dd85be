"""Wu-Manber multi-pattern search over word sequences ("A fast algorithm for multi-pattern searching", 1994).

Matching operates on words instead of characters. A cursor hashes the block of words ending at its position, and a
shift table gives the distance it can advance without skipping the end of a pattern. When the shift is zero, the
patterns in the block's hash bucket are compared with the text. The scan is vectorised: many cursors advance in
lockstep, each over its own segment of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tunelake.llm.arrays import (
    TokenizedTexts,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)

_WORDS_PER_CURSOR = 64
_COMPARISON_BATCH_SIZE = 1 << 14
_HALF_WIDTH_BITS = np.uint64(32)


class PatternSet:
    """A searchable set of ``length``-word patterns that begin at the word indices ``starts`` in ``source``."""

    def __init__(
        self,
        source: TokenizedTexts,
        hashes: np.ndarray,
        starts: np.ndarray,
        length: int,
    ):
        self.length = length
        self._source = source
        self._block = min(3, (length + 1) // 2)

        # Keep the table sparse so that a block found in no pattern almost always gets the maximum shift.
        self.shifts = np.full(
            1 << (8 * len(starts) + 4096).bit_length(),
            length - self._block + 1,
            np.uint8,
        )
        for shift in reversed(range(length - self._block + 1)):
            self.shifts[self._entries(hashes, starts + length - 1 - shift)] = shift

        keys = self._bucket_keys(hashes, starts)
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._firsts = starts[order]

    def find(
        self, text: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches, as arrays of their starting word indices in ``text`` and in the source."""
        starts = self.stops(hashes) - self.length + 1
        starts = starts[text.owners(starts) == text.owners(starts + self.length - 1)]
        keys = self._bucket_keys(hashes, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in slice_by_size(sizes, _COMPARISON_BATCH_SIZE):
            text_starts = np.repeat(starts[batch], sizes[batch])
            source_starts = self._firsts[
                concat_ranges(bucket_starts[batch], sizes[batch])
            ]
            is_match = self._compare(text, text_starts, source_starts)
            yield text_starts[is_match], source_starts[is_match]

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions: the visited word indices whose shift is zero."""
        cursors = np.arange(self.length - 1, len(hashes), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(hashes))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._entries(hashes, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _block_hashes(self, hashes: np.ndarray, block_ends: np.ndarray) -> np.ndarray:
        return mix64(
            sum(
                hashes[block_ends - i] * np.uint64(2 * i + 1)
                for i in range(self._block)
            )
        )

    def _entries(self, hashes: np.ndarray, block_ends: np.ndarray) -> np.ndarray:
        return (
            self._block_hashes(hashes, block_ends) & np.uint64(len(self.shifts) - 1)
        ).view(np.int64)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build sort keys: the suffix block hash selects the bucket, and the prefix block hash orders patterns in it."""
        suffix = self._block_hashes(hashes, starts + self.length - 1)
        prefix = self._block_hashes(hashes, starts + self._block - 1)
        return (suffix << _HALF_WIDTH_BITS) | (prefix >> _HALF_WIDTH_BITS)

    def _compare(
        self, text: TokenizedTexts, text_starts: np.ndarray, source_starts: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the candidates whose words all match their pattern byte for byte."""
        text_words, source_words = (
            (starts[:, None] + np.arange(self.length)).ravel()
            for starts in (text_starts, source_starts)
        )
        text_offsets = text.starts[text_words]
        source_offsets = self._source.starts[source_words]
        text_sizes = text.ends[text_words] - text_offsets
        source_sizes = self._source.ends[source_words] - source_offsets
        sizes = np.minimum(text_sizes, source_sizes)
        bytes_match = (
            text.data[concat_ranges(text_offsets, sizes)]
            == self._source.data[concat_ranges(source_offsets, sizes)]
        )
        words_match = np.logical_and.reduceat(
            bytes_match, lengths_to_offsets(sizes)[:-1]
        ) & (text_sizes == source_sizes)
        return words_match.reshape(-1, self.length).all(axis=1)
