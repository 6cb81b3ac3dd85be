"""Store a corpus as binary token id files that a training loop can memory-map.

File layout, in order (little-endian):

- the concatenated token ids of all documents, 16 bits each if the vocabulary fits and 32 bits otherwise;
- the document boundary offsets, from 0 to the token count, Elias-Fano encoded;
- the document ids relative to the first one, also Elias-Fano encoded;
- a fixed-size footer that locates these sections.

For documents of about a thousand tokens, a boundary takes about 12 bits, versus 64 in a plain offset table.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import elias_fano
from tunelake.llm.arrays import lengths_to_offsets, slice_by_size
from tunelake.llm.rows import split_batches, whole_text
from tunelake.llm.storage import (
    INDEX_DIR,
    Folder,
    create_folder,
    split_into_files,
    resolve_folder,
)
from tunelake.llm.tokenizer import TextEncoder, ids_to_binary
from tunelake.operators.ordered import with_preceding_sum
from tunelake.session import get_shuffle_partitions
from tunelake.sources.files import materialize

# Bytes per token id, token count, sizes of the two Elias-Fano sections, null doc_id count, first doc_id, magic bytes.
_FOOTER_FORMAT = "<BQIIIq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC = b"TOKENS01"
_TEXT_BYTES_PER_BATCH = 2 << 20
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 26,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write the ids in ``doc_id`` order to a new folder at ``path``.

    Returns the folder's index: each ``file`` with its ``n_documents``, ``n_tokens`` and global token offset ``start``.
    Files roll over shortly after reaching ``tokens_per_file``, always at a document boundary.

    Null or empty text is encoded as just ``end_id``. Every row is written, including duplicates: null ``doc_id``
    values sort first, and ties are broken by a hash of the text. A very long text produces an oversized file. Empty
    input gives an empty index. All other columns are ignored, regardless of name.
    """
    spark = documents_df.sparkSession
    encoder = TextEncoder(spark, tokenizer_path, end_id)
    write_partition = partial(
        _write_files,
        folder=create_folder(spark, path),
        encoder=encoder,
        limit=tokens_per_file,
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    file_stats_df = (
        documents_df.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "file string, n_documents bigint, n_tokens bigint")
    )
    index_df = with_preceding_sum(
        materialize(file_stats_df), [], ["file"], F.col("n_tokens"), "start"
    )
    index_df.hint("rebalance").write.parquet(f"{path}/{INDEX_DIR}")
    return spark.read.parquet(f"{path}/{INDEX_DIR}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` as little-endian 32-bit integers."""
    index_df = (
        spark.read.parquet(f"{path}/{INDEX_DIR}")
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    read_partition = partial(_read_files, folder=resolve_folder(spark, path))
    return index_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file. Documents are addressed by their index in the file."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("This is not a whole token file.")
        fields = struct.unpack(_FOOTER_FORMAT, footer)
        (
            width,
            n_tokens,
            boundary_bytes,
            doc_id_bytes,
            self._unnamed,
            self._first_doc_id,
            _,
        ) = fields
        encoded_sections = file.read_at(boundary_bytes + doc_id_bytes, width * n_tokens)
        self._file = file
        self._id_type = np.dtype(f"<u{width}")
        self._boundaries = elias_fano.EliasFano(encoded_sections[:boundary_bytes])
        self._doc_ids = elias_fano.EliasFano(encoded_sections[boundary_bytes:])

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the token offset of each document in ``[start, stop)``, followed by the end offset of the last."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of the documents in ``[start, stop)``."""
        start_offset, end_offset = (
            int(self._boundaries.select(index, index + 1)[0]) for index in (start, stop)
        )
        width = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at(
                (end_offset - start_offset) * width, start_offset * width
            ),
            self._id_type,
        )

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of every document."""
        non_null_doc_ids = (
            self._doc_ids.select(0, len(self._doc_ids)).view(np.int64)
            + self._first_doc_id
        )
        return pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(non_null_doc_ids)]
        )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: Folder, encoder: TextEncoder, limit: int
) -> Iterator[pa.RecordBatch]:
    text_batches = split_batches(batches, min(_TEXT_BYTES_PER_BATCH, limit))
    encoded_chunks = (
        (batch["doc_id"].to_pylist(), *encoder.encode(batch["text"]))
        for batch in text_batches
    )
    for stem, chunks in split_into_files(
        ((len(chunk[1]), chunk) for chunk in encoded_chunks), limit
    ):
        with folder.write(file_name := f"{stem}.tokens") as stream:
            n_documents, n_tokens = _write_file(
                stream, chunks, width=2 if encoder.max_id < 1 << 16 else 4
            )
        yield pa.record_batch(
            {"file": [file_name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
        )


def _write_file(
    stream: pa.NativeFile,
    chunks: Iterable[tuple[list[int | None], np.ndarray, np.ndarray]],
    width: int,
) -> tuple[int, int]:
    doc_ids, lengths = [], []
    for chunk_doc_ids, token_ids, offsets in chunks:
        stream.write(token_ids.astype(f"<u{width}"))
        doc_ids.append(
            np.array(
                [doc_id for doc_id in chunk_doc_ids if doc_id is not None], np.int64
            )
        )
        lengths.append(np.diff(offsets))
    non_null_doc_ids = np.concatenate(doc_ids)
    boundaries = lengths_to_offsets(np.concatenate(lengths))
    n_documents = len(boundaries) - 1
    n_tokens = int(boundaries[-1])
    first_doc_id = int(non_null_doc_ids[0]) if len(non_null_doc_ids) else 0
    encoded_sections = [
        elias_fano.encode(boundaries),
        elias_fano.encode((non_null_doc_ids - first_doc_id).view(np.uint64)),
    ]
    footer = struct.pack(
        _FOOTER_FORMAT,
        width,
        n_tokens,
        *map(len, encoded_sections),
        n_documents - len(non_null_doc_ids),
        first_doc_id,
        _MAGIC,
    )
    stream.write(b"".join([*encoded_sections, footer]))
    return n_documents, n_tokens


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: Folder
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with folder.open(entry["file"]) as file:
            token_file = TokenFile(file)
            doc_ids, offsets = token_file.doc_ids(), token_file.offsets(
                0, len(token_file)
            )
            lengths = np.diff(offsets)
            for doc_slice in slice_by_size(lengths, _TOKENS_PER_BATCH):
                token_ids = ids_to_binary(
                    token_file.ids(doc_slice.start, doc_slice.stop), lengths[doc_slice]
                )
                starts = entry["start"] + offsets[doc_slice]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_slice],
                        "start": starts,
                        "n_tokens": lengths[doc_slice],
                        "ids": token_ids,
                    }
                )
