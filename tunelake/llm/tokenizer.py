"""Tokenize text in Spark tasks using the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are pre-tokenized at boundaries where the tokenizer itself would split.
The library encodes only the pieces missing from the worker's cache, and NumPy concatenates the ids. The output is
identical to encoding whole texts but several times faster, and a huge text needs no more memory than its token ids.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import islice, product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tunelake.llm.arrays import lengths_to_offsets, get_text_buffers

# About 70 MB per worker. Common pieces appear early, so a full cache stops growing rather than evicting entries.
_MAX_CACHED_PIECES = 500_000
_PIECES_PER_CALL = 2048

# Lead bytes of UTF-8 whitespace and of special tokens, since whitespace is split differently before a special token.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, *b"<["])
_PUNCTUATION = b'.,;:!?")]}*#$%&'


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_to_binary(token_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``token_ids`` by ``lengths`` and pack each sequence as a binary value of little-endian uint32."""
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(lengths)),
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


class TextEncoder:
    """Encode texts with a tokenizer file that is read on the driver and broadcast, appending ``end_id`` to each."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer_json = Path(path).read_text("utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id = end_id
        self.max_id = max(end_id, *tokenizer.get_vocab().values())
        self._cuts_are_safe = _supports_pretokenization(tokenizer)
        # Python workers reuse their copy of a broadcast value across tasks, so anything cached in it persists too.
        self._worker_state = spark.sparkContext.broadcast(
            {"definition": tokenizer_json}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offset into them. Texts must not be null."""
        pieces, piece_offsets = (
            _pretokenize(texts)
            if self._cuts_are_safe
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = pieces.dictionary_encode()
        packed_ids, byte_offsets = get_text_buffers(
            self._ids_as_bytes(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        offsets = byte_offsets[piece_offsets] // 4
        return np.insert(
            packed_ids.view(np.uint32), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    def _ids_as_bytes(self, distinct_pieces: pa.Array) -> pa.Array:
        state = self._worker_state.value
        if "tokenizer" not in state:
            state.update(tokenizer=_load_tokenizer(state["definition"]), known={})
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        cache = state["known"]
        cached_ids = list(map(cache.get, pieces))
        cache_misses = [piece for piece, ids in zip(pieces, cached_ids) if ids is None]
        newly_encoded = dict(
            zip(cache_misses, _encode_pieces(state["tokenizer"], cache_misses))
        )
        if self._cuts_are_safe:
            cacheable = (
                (piece, ids) for piece, ids in newly_encoded.items() if len(piece) <= 32
            )
            cache.update(islice(cacheable, _MAX_CACHED_PIECES - len(cache)))
        return pa.array(
            [
                newly_encoded[piece] if ids is None else ids
                for piece, ids in zip(pieces, cached_ids)
            ],
            pa.large_binary(),
        )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_pieces(tokenizer: Tokenizer, pieces: list[str]) -> Iterator[bytes]:
    for start in range(0, len(pieces), _PIECES_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(
            pieces[start : start + _PIECES_PER_CALL], add_special_tokens=False
        ):
            yield array("I", encoding.ids).tobytes()


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into pieces and return them with each text's offset into the pieces.

    Splits before a space and around a line feed unless whitespace follows, and between a letter and punctuation.
    """
    data, offsets = get_text_buffers(texts)
    raw_bytes = data.tobytes()

    def match_bytes(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_non_whitespace = np.append(~match_bytes(_WHITESPACE_LEAD_BYTES), False)
    # Prevent the lookahead from crossing into the next text.
    is_non_whitespace[offsets] = False
    next_is_non_whitespace = is_non_whitespace[1:-1]
    line_feeds = (data[:-1] == ord("\n")) & next_is_non_whitespace
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & next_is_non_whitespace | line_feeds
    is_boundary[1:-1] |= (
        line_feeds
        | match_bytes(ascii_letters.encode())[:-1] & match_bytes(_PUNCTUATION)[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(raw_bytes)
    )
    return pieces, np.searchsorted(boundaries, offsets)


def _supports_pretokenization(tokenizer: Tokenizer) -> bool:
    """Check that ``_pretokenize`` preserves the tokenizer's splits on all length-4 sequences of character classes.

    A tokenizer that fails the check is given whole texts.
    """

    def split_with_tokenizer(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    ):
        return False
    if any(
        len(_pretokenize(pa.array([f"x {token.content}x"]))[0]) > 1
        for token in added_tokens
    ):
        return False
    sample_text = "".join(map("".join, product("sA1 \n.'é", repeat=4)))
    return split_with_tokenizer(sample_text) == [
        part
        for piece in _pretokenize(pa.array([sample_text]))[0].to_pylist()
        for part in split_with_tokenizer(piece)
    ]
