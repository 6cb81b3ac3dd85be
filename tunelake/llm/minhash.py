"""MinHash LSH banding for paragraphs, and exact Jaccard similarity for verifying the candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tunelake.llm.arrays import (
    TokenizedTexts,
    mix64,
    lengths_to_offsets,
    hash_ranges,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"

_SHINGLES_PER_BATCH = 4096


def tune_bands(threshold: float, min_recall: float, max_bands: int) -> tuple[int, int]:
    """Return the most selective LSH parameters ``(bands, rows)`` that meet the recall target.

    Two sets with similarity ``s`` collide in some band with probability ``1 - (1 - s ** rows) ** bands``, which must
    reach ``min_recall`` at ``threshold``. Recall takes priority: ``max_bands`` is exceeded if even one row needs more.
    """
    if not (0 < threshold <= 1 and 0 < min_recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")

    def required_bands(rows: int) -> int:
        return (
            1
            if threshold == 1
            else math.ceil(math.log(1 - min_recall) / math.log(1 - threshold**rows))
        )

    rows = max(
        (rows for rows in range(1, 9) if required_bands(rows) <= max_bands), default=1
    )
    return required_bands(rows), rows


@dataclass(frozen=True)
class BandingConfig:
    """Settings for splitting texts into units and assigning each unit an LSH bucket per band."""

    min_words: int
    shingle_words: int
    bands: int
    rows: int
    threshold: float = 0.8

    def units(self, texts: pa.Array) -> pa.Table:
        """Split texts into paragraphs and stretches, each with ``row``, byte range, word ``digest`` and ``buckets``.

        A paragraph is a line of any length, or a block of short lines totalling at least ``min_words``. Blocks are
        compared with blocks and long lines, and short lines with lines, so a line near that length is emitted twice.

        A stretch is a maximal run of sliding windows of ``min_words`` words (stride 1) with the same MinHash, as in
        winnowing. Identical windows are therefore guaranteed to fall in stretches that share a bucket.
        """
        words = TokenizedTexts.split(texts, WHITESPACE)
        hashes = words.hashes()
        line_breaks = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        lines = _bounds_to_ranges(words.offsets, line_breaks)
        unit_groups = [
            (
                True,
                self._banded(
                    hashes, self._long_paragraphs(words, lines, line_breaks), seed=0
                ),
            ),
            (True, self._banded(hashes, self._short_paragraphs(hashes, lines), seed=1)),
            (False, self._stretches(words, hashes)),
        ]
        return pa.concat_tables(
            pa.table(
                {
                    **_to_byte_ranges(words, starts, ends),
                    "is_paragraph": np.full(len(starts), is_paragraph),
                    "digest": hash_ranges(hashes, starts, ends).view(np.int64),
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(len(starts) + 1, dtype=np.int32) * len(buckets),
                        buckets.T.ravel().view(np.int64),
                    ),
                }
            )
            for is_paragraph, (starts, ends, buckets) in unit_groups
        )

    def windows(self, texts: pa.Array) -> pa.Table:
        """Return the ``row``, byte range and ``digest`` of every sliding window of ``min_words`` words."""
        words = TokenizedTexts.split(texts, WHITESPACE)
        starts = _firsts(words, self.min_words)
        digests = hash_ranges(words.hashes(), starts, starts + self.min_words).view(
            np.int64
        )
        return pa.table(
            {
                **_to_byte_ranges(words, starts, starts + self.min_words),
                "digest": digests,
            }
        )

    def _long_paragraphs(
        self, words: TokenizedTexts, lines: np.ndarray, line_breaks: np.ndarray
    ) -> np.ndarray:
        """Return the spans of long lines and of the blocks between them, both unsplit and split at blank lines."""
        long_line_bounds = lines[lines[:, 1] - lines[:, 0] >= self.min_words].ravel()
        blank_lines = line_breaks[1:][np.diff(line_breaks) == 0]
        spans = np.concatenate(
            [
                _bounds_to_ranges(words.offsets, long_line_bounds),
                _bounds_to_ranges(words.offsets, long_line_bounds, blank_lines),
            ]
        )
        return np.unique(spans[spans[:, 1] - spans[:, 0] >= self.min_words], axis=0)

    def _short_paragraphs(self, hashes: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Return all short lines, plus long lines with few enough distinct shingles to match a short one."""
        shingles, counts = _shingles(hashes, *lines.T, self.shingle_words)
        # Truncating hashes to 32 bits can only undercount distinct shingles, so it causes no false negatives.
        packed_keys = np.sort(
            np.repeat(np.arange(len(lines)) << 32, counts)
            | (shingles >> np.uint64(32)).view(np.int64)
        )
        distinct_counts = np.bincount(
            packed_keys[np.diff(packed_keys, prepend=-1) != 0] >> 32,
            minlength=len(lines),
        )
        return lines[
            max(self.min_words - self.shingle_words, 1) / distinct_counts
            >= self.threshold
        ]

    def _banded(
        self, hashes: np.ndarray, spans: np.ndarray, seed: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends = spans.T
        shingles, counts = _shingles(hashes, starts, ends, self.shingle_words)
        shingle_offsets = lengths_to_offsets(counts)[:-1]
        multipliers = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ) | np.uint64(1)
        buckets = np.full((self.bands, len(starts)), seed, np.uint64)
        for i, multiplier in enumerate(multipliers):
            band = i // self.rows
            buckets[band] = mix64(
                buckets[band]
                + np.minimum.reduceat(shingles * multiplier, shingle_offsets)
            )
        return starts, ends, buckets

    def _stretches(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Windows must match exactly, so long shingles cost no recall, while short ones recur by chance in a large corpus.
        shingle_size = max(self.min_words // 3, 1)
        positions = np.arange(max(len(words) - shingle_size + 1, 0))
        min_hashes = hash_ranges(hashes, positions, positions + shingle_size)
        current_width = 1
        target_width = self.min_words - shingle_size + 1
        while current_width < target_width:
            step = min(current_width, target_width - current_width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            current_width = current_width + step
        starts = _firsts(words, self.min_words)
        min_hashes = min_hashes[starts]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(min_hashes) != 0) | (np.diff(starts) != 1)
        return (
            starts[is_boundary[:-1]],
            starts[is_boundary[1:]] + self.min_words,
            mix64(min_hashes[is_boundary[:-1]])[None],
        )


class ShingleSets:
    """Word shingle sets for a batch of texts."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = TokenizedTexts.split(texts, WHITESPACE)
        self._shingles, counts = _shingles(
            words.hashes(), words.offsets[:-1], words.offsets[1:], shingle_words
        )
        self._owners = np.repeat(np.arange(len(counts)), counts)
        self._offsets = lengths_to_offsets(counts)

    def as_lists(self) -> pa.ListArray:
        """Return the shingle hashes of each text, including duplicates."""
        return pa.ListArray.from_arrays(
            self._offsets.astype(np.int32), self._shingles.view(np.int64)
        )

    def jaccard(self, start: int, stop: int) -> np.ndarray:
        """Return the exact pairwise Jaccard similarity matrix for the texts with indices in ``[start, stop)``."""
        shingle_slice = slice(self._offsets[start], self._offsets[stop])
        num_texts = stop - start
        order = np.argsort(self._shingles[shingle_slice])
        shingles = self._shingles[shingle_slice][order]
        row_indices = self._owners[shingle_slice][order] - start
        shingle_ids = lengths_to_offsets(shingles[1:] != shingles[:-1])
        intersections = np.zeros((num_texts, num_texts))
        for batch_start in range(0, shingle_ids[-1] + 1, _SHINGLES_PER_BATCH):
            batch = slice(
                *np.searchsorted(
                    shingle_ids, [batch_start, batch_start + _SHINGLES_PER_BATCH]
                )
            )
            incidence = np.zeros(
                (
                    num_texts,
                    min(_SHINGLES_PER_BATCH, shingle_ids[-1] + 1 - batch_start),
                ),
                np.float32,
            )
            incidence[row_indices[batch], shingle_ids[batch] - batch_start] = 1
            intersections += incidence @ incidence.T
        sizes = intersections.diagonal()
        return intersections / (sizes[:, None] + sizes - intersections)


def _bounds_to_ranges(*bounds: np.ndarray) -> np.ndarray:
    """Merge the boundaries and return the ``(start, end)`` range between each consecutive pair."""
    sorted_bounds = np.unique(np.concatenate(bounds))
    return np.column_stack([sorted_bounds[:-1], sorted_bounds[1:]])


def _shingles(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and the count per word range. A non-empty range under ``length`` is one shingle."""
    counts = np.maximum(ends - starts - length + 1, ends > starts)
    positions = concat_ranges(starts, counts)
    return (
        hash_ranges(
            hashes, positions, np.minimum(positions + length, np.repeat(ends, counts))
        ),
        counts,
    )


def _firsts(words: TokenizedTexts, length: int) -> np.ndarray:
    """Return the start index of every window of ``length`` words that fits within a single text."""
    return concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - length + 1, 0)
    )


def _to_byte_ranges(
    words: TokenizedTexts, word_starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    rows = words.owners(word_starts)
    text_starts = words.byte_offsets[rows]
    starts = words.starts[word_starts] - text_starts
    ends = words.ends[ends - 1] - text_starts
    return {"row": rows, "start": starts.astype(np.int32), "end": ends.astype(np.int32)}
