"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Each context window is a bin, and a histogram counts the open windows at each fill level. Every document is placed
to minimize the sum of the squared counts (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006).
This keeps gaps of all sizes available, so most later documents fill a window exactly. Each partition is packed
independently in a single streaming pass.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import (
    group_values_by_row,
    lengths_to_offsets,
    make_struct_array,
)
from tunelake.llm.rows import split_batches, repartition_if_small, whole_text
from tunelake.llm.tokenizer import TextEncoder, ids_to_binary

_SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_TEXT_BYTES_PER_BATCH = 2 << 20
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_open: int = 4096,
    fill_gaps: bool = True,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and pack the tokens into sequences of at most ``capacity``.

    Returns one row per sequence with a unique ``sequence_id``, ``n_tokens``, the unpadded ``ids`` as little-endian
    32-bit integers, the document ``pieces`` it contains, and the ``padding`` needed to reach the capacity (0 if the
    length is a power of two). Every token belongs to exactly one piece. See ``pack`` for how documents are split.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as needed. Every row is
    packed, including rows with a null or duplicate ``doc_id``. Empty input returns no sequences. Other columns are
    not read, regardless of their names. Large inputs are not shuffled.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive.")
    encoder = TextEncoder(documents.sparkSession, tokenizer_path, end_id)
    packer = partial(pack, capacity=capacity, max_open=max_open, fill_gaps=fill_gaps)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = packer(_encode_documents(batches, encoder))
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        while window_batch := list(islice(windows, _SEQUENCES_PER_BATCH)):
            yield _windows_to_record_batch(
                window_batch, list(islice(sequence_ids, len(window_batch)))
            )

    texts = repartition_if_small(documents).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text")
    )
    # Sort by hash so that task retries are deterministic and adjacent documents in a sequence are unrelated.
    sequences = texts.sortWithinPartitions(F.xxhash64("doc_id", "text")).mapInArrow(
        pack_partition, _SEQUENCES_SCHEMA
    )
    padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    return sequences.withColumn("padding", padding)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with its slice of ``ids`` and their CRC32 checksum."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    sliced = pieces.withColumn(
        "ids", F.col("ids").substr(4 * F.col("offset") + 1, 4 * F.col("length"))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return sliced.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack(
    documents: Iterable[Piece], capacity: int, max_open: int, fill_gaps: bool
) -> Iterator[Window]:
    """Pack documents into windows of at most ``capacity`` tokens, yielding each window as it is closed.

    A long document is split into full windows, and its remainder is placed like a short document. Open windows are
    flushed at the end of the input and whenever their number exceeds ``max_open``. With ``fill_gaps``, a flush splits
    the emptiest windows to fill the others, leaving at most one partial window. Without it, a document that fits in
    one window is never split.
    """
    level_index = FillLevelIndex(capacity)
    for piece in documents:
        while len(piece.ids) > capacity:
            full_piece, piece = piece.cut(capacity)
            yield [full_piece]
        # Copy the slice so that a buffered piece does not keep its entire batch's token array in memory.
        if full_window := level_index.place(piece._replace(ids=piece.ids.copy())):
            yield full_window
        if level_index.open_windows > max_open:
            yield from level_index.finish(fill_gaps)
            level_index = FillLevelIndex(capacity)
    yield from level_index.finish(fill_gaps)


class FillLevelIndex:
    """Index of open windows by fill level. Empty and full windows are not counted, so both ends of ``counts`` stay 0."""

    def __init__(self, capacity: int):
        self.counts = np.zeros(capacity + 1, np.int32)
        self.open_windows = 0
        self._capacity = capacity
        self._windows: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding ``size`` tokens minimizes the sum of squares.

        Level 0 means opening a new window. Ties go to the fuller window.
        """
        source_counts = self.counts[: self._capacity - size + 1]
        target_counts = self.counts[size:]
        cost_delta = (1 - 2 * source_counts) + (2 * target_counts + 1)
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int32).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to a window at the best fill level, and return that window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._windows[level].pop()
            self._count(level, -1)
        window.append(piece)
        level += len(piece.ids)
        if level == self._capacity:
            return window
        self._windows[level].append(window)
        self._count(level, 1)
        return None

    def finish(self, fill_gaps: bool) -> Iterator[Window]:
        """Yield the open windows, fullest first, filling their gaps from the emptiest ones if ``fill_gaps`` is set."""
        pending = deque(
            (level, window)
            for level in sorted(self._windows)
            for window in self._windows[level]
        )
        donor_pieces: list[Piece] = []
        while pending or donor_pieces:
            level, window = pending.pop() if pending else (0, [])
            while fill_gaps and level < self._capacity and (donor_pieces or pending):
                donor_pieces = donor_pieces or pending.popleft()[1]
                filler, remainder = donor_pieces.pop().cut(self._capacity - level)
                window.append(filler)
                level += len(filler.ids)
                if len(remainder.ids):
                    donor_pieces.append(remainder)
            yield window

    def _count(self, level: int, delta: int) -> None:
        self.counts[level] += delta
        self.open_windows += delta


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[Piece]:
    for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
        token_ids, offsets = encoder.encode(batch["text"])
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            yield Piece(doc_id, end - start, 0, token_ids[start:end])


def _windows_to_record_batch(
    windows: list[Window], sequence_ids: list[int]
) -> pa.RecordBatch:
    doc_ids, doc_tokens, starts, token_arrays = zip(
        *(piece for window in windows for piece in window)
    )
    piece_lengths = np.array([len(token_ids) for token_ids in token_arrays])
    window_indices = np.repeat(
        np.arange(len(windows)), [len(window) for window in windows]
    )
    window_sizes = np.bincount(window_indices, piece_lengths).astype(np.int64)
    offsets = (
        lengths_to_offsets(piece_lengths)[:-1]
        - lengths_to_offsets(window_sizes)[window_indices]
    )
    doc_ids = pa.array(doc_ids, pa.int64())
    pieces = make_struct_array(
        doc_id=doc_ids,
        start=starts,
        length=piece_lengths,
        doc_tokens=doc_tokens,
        offset=offsets,
    )
    return pa.record_batch(
        {
            "sequence_id": sequence_ids,
            "n_tokens": window_sizes,
            "ids": ids_to_binary(np.concatenate(token_arrays), window_sizes),
            "pieces": group_values_by_row(window_indices, pieces, len(windows)),
        }
    )
