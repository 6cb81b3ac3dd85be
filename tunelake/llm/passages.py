"""Deduplicate passages across documents using MinHash LSH banding of paragraphs.

Paragraphs that share a band are verified by exact Jaccard similarity and clustered into connected components. Each
component is kept only in its first document. A passage pasted into a longer paragraph does not make that paragraph
similar to any other, so sliding windows of words are banded too. These can start at any word and must match exactly.

Every line counts as a paragraph regardless of length, and the minimum passage length applies to a run of adjacent
repeated paragraphs. Changing one word can make a short line dissimilar to its original, and rewrapping a text changes
all of its lines, so a block of short lines is also compared as a single paragraph.

Only hashes and byte ranges are shuffled to find collisions. Exact duplicates are then reduced to their first
document, and text is fetched only for the distinct units (paragraphs or windows) that still share a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import (
    TokenizedTexts,
    coverage_mask,
    group_values_by_row,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    runs,
    make_struct_array,
    get_text_buffers,
)
from tunelake.llm.minhash import WHITESPACE, BandingConfig, ShingleSets, tune_bands
from tunelake.llm.prefix_filter import split_by_rare_shingles
from tunelake.llm.rows import (
    MAX_BATCH_BYTES,
    ROW_KEY,
    add_arrow_columns,
    split_batches,
    row_key,
    repartition_if_small,
    whole_text,
)
from tunelake.llm.shards import (
    MAX_SHARDS_PER_BUCKET,
    cluster_members,
    shard_buckets,
    has_multiple_members,
    build_spanning_forest,
)
from tunelake.operators.skew import lookup_join
from tunelake.operators.unions import union_all
from tunelake.sources.files import materialize, materialized

_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
_SPAN_SCHEMA = "id bigint, version bigint, start int, end int"
_RESULT_SCHEMA = (
    "text string, n_words bigint, shared_words bigint, removed_words bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>, source_ids array<bigint>"
)
# When sizing shards, a paragraph's weight increases by one for each multiple of this many bytes.
_BYTES_PER_MEMBER = 4096


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    min_recall: float = 0.99,
    max_bands: int = 8,
    shard_size: int = 512,
) -> DataFrame:
    """Remove from each text the passages that also appear in a document with a smaller ``doc_id``.

    A passage is either an exact match of at least ``min_words`` consecutive words at any position, or a run of
    adjacent near-duplicate paragraphs totaling at least that many words. Each paragraph in the run must be connected
    to one in an earlier document by a chain of Jaccard similarities of at least ``threshold``, computed on shingles of
    ``shingle_words`` words. Lines shorter than one shingle must match exactly.

    Every line is a paragraph, and so is every block of at least ``min_words`` words. A block is a maximal run of lines
    that each have fewer than ``min_words`` words, or a section of such a run delimited by blank lines. Blocks are
    compared with other blocks and with long lines. Like lines, they are removed in full, including words that differ.

    Exact matches are always found. Two paragraphs exactly at the threshold become a candidate pair with probability
    ``min_recall``, which rises with similarity. Words are split on ASCII whitespace, ASCII-lowercased and compared by
    64-bit hash. ``shard_size`` limits the work per task and does not affect the result.

    Returns one row per input row with ``doc_id``, the remaining ``text``, the original ``n_words``, ``shared_words``
    (words that also appear in another document), ``removed_words`` (a subset of those), ``removed_spans`` (code point
    ranges in the original text) and ``source_ids`` (the documents that retain the removed passages).

    A null text stays null and has no words. Rows with the same id count as one document, and repeats within a single
    document are kept. Null ids are treated as one id that sorts last. Texts are never truncated, and empty input
    returns no rows. Other columns are neither read nor returned.
    """
    if not 0 < shingle_words <= min_words:
        raise ValueError("A passage must have room for a shingle of at least one word.")
    banding = BandingConfig(
        min_words,
        shingle_words,
        *tune_bands(threshold, min_recall, max_bands),
        threshold,
    )
    texts = repartition_if_small(documents).select("doc_id", *row_key(), "text")
    return _remove_repeats(
        texts, _find_repeats(texts, banding, threshold, shard_size), min_words
    )


@materialized
def _find_repeats(
    texts: DataFrame, banding: BandingConfig, threshold: float, shard_size: int
) -> DataFrame:
    """Return the ``repeats`` of each document with shared content, as byte ranges with their source document."""
    colliding = _find_colliding_units(texts, banding)
    excerpts = _extract_candidate_excerpts(colliding, texts)
    is_paragraph = F.col("is_paragraph")

    leaders = _cluster_paragraphs(
        excerpts.filter(is_paragraph), banding.shingle_words, threshold, shard_size
    )
    paragraphs = lookup_join(
        colliding.filter(is_paragraph).drop("bucket").distinct(), leaders, ["digest"]
    )
    clustered = materialize(
        paragraphs.withColumn("digest", F.coalesce("leader", "digest")).drop("leader")
    )
    windows = _extract_spans(
        excerpts.filter(~is_paragraph), banding.windows, "digest bigint"
    )
    occurrences = union_all(
        [
            clustered,
            colliding.filter(~is_paragraph).drop("bucket"),
            windows.withColumn("is_paragraph", F.lit(False)),
        ]
    )

    repeat = F.struct(
        "start",
        "end",
        "is_paragraph",
        "source",
        (F.col("source") < F.col("id")).alias("is_later"),
    )
    with_source = _with_source_document(occurrences, ["is_paragraph", "digest"])
    return with_source.groupBy(*ROW_KEY).agg(F.collect_set(repeat).alias("repeats"))


def _extract_spans(
    df: DataFrame, find_spans: Callable[[pa.Array], pa.Table], schema: str
) -> DataFrame:
    """Materialize the spans that ``find_spans`` returns for each ``text``, with document-relative offsets.

    If ``df`` has a ``start`` column, each text is treated as an excerpt beginning at that offset.
    """
    base_offset = F.col("start") if "start" in df.columns else F.lit(0)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            spans = find_spans(batch["text"])
            parent_rows = batch.drop_columns("text").take(spans["row"].combine_chunks())
            spans = spans.drop_columns("row")
            column_names = [*parent_rows.schema.names, *spans.schema.names]
            yield from pa.table(
                [*parent_rows.columns, *spans.columns], column_names
            ).to_batches()

    input_df = df.select(
        base_offset.alias("origin"), *ROW_KEY, whole_text().alias("text")
    )
    spans_df = input_df.mapInArrow(
        extract_partition, f"origin int, {_SPAN_SCHEMA}, {schema}"
    )
    document_offsets = {
        bound: F.col("origin") + F.col(bound) for bound in ("start", "end")
    }
    return materialize(spans_df.withColumns(document_offsets).drop("origin"))


@materialized
def _find_colliding_units(texts: DataFrame, banding: BandingConfig) -> DataFrame:
    """Return one row per unit and ``bucket``, keeping only buckets with more than one unit."""
    units = _extract_spans(
        texts,
        banding.units,
        "is_paragraph boolean, digest bigint, buckets array<bigint>",
    )
    banded = units.withColumn("bucket", F.explode("buckets")).drop("buckets")
    return lookup_join(banded, _find_shared_buckets(banded), ["bucket"], "left_semi")


def _find_shared_buckets(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket")
    )


@materialized
def _extract_candidate_excerpts(colliding: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each distinct candidate unit from its first document, with its ``text`` and shared ``buckets``."""
    distinct_units = materialize(
        colliding.groupBy("bucket", "digest").agg(F.min("id").alias("id"))
    )
    candidates = lookup_join(
        distinct_units, _find_shared_buckets(distinct_units), ["bucket"], "left_semi"
    )
    units_by_document = (
        colliding.join(candidates, ["bucket", "digest", "id"], "left_semi")
        .repartition(*ROW_KEY)
        .groupBy(*_SPAN_COLUMNS, "is_paragraph", "digest")
        .agg(F.collect_list("bucket").alias("buckets"))
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_list(
                F.struct("start", "end", "is_paragraph", "digest", "buckets")
            ).alias("units")
        )
    )
    source_documents = texts.select(
        *ROW_KEY, whole_text().cast("binary").alias("bytes")
    ).join(units_by_document, ROW_KEY)
    excerpt = (
        F.col("bytes")
        .substr(F.col("start") + 1, F.col("end") - F.col("start"))
        .cast("string")
    )
    return (
        source_documents.select(*ROW_KEY, "bytes", F.inline("units"))
        .withColumn("text", excerpt)
        .drop("bytes")
    )


@materialized
def _cluster_paragraphs(
    paragraphs: DataFrame, shingle_words: int, threshold: float, shard_size: int
) -> DataFrame:
    """Return the component ``leader`` for each ``digest`` whose paragraph shares a bucket with a similar one."""
    member = F.struct(F.col("digest").alias("node"), "text").alias("member")
    weight = 1 + F.floor(F.octet_length("member.text") / _BYTES_PER_MEMBER)
    banded = paragraphs.select(F.explode("buckets").alias("bucket"), member)
    refined = split_by_rare_shingles(
        banded, shingle_words, threshold, MAX_SHARDS_PER_BUCKET * shard_size
    )
    shards = shard_buckets(refined, shard_size, weight)
    total_bytes = F.aggregate(
        "members",
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.octet_length(x["text"]),
    )
    verify_pairs = partial(
        _verify_candidate_pairs, shingle_words=shingle_words, threshold=threshold
    )

    def find_edges(shard_pairs: DataFrame) -> DataFrame:
        is_same_shard = F.col("members.node") == F.col("probes.node")
        combined_members = (
            F.when(is_same_shard, F.col("members"))
            .otherwise(F.concat("members", "probes"))
            .alias("members")
        )
        return (
            shard_pairs.select(combined_members)
            .withColumn("size", total_bytes)
            .mapInArrow(verify_pairs, "one bigint, other bigint")
        )

    leaders = cluster_members(
        materialize(shards.filter(has_multiple_members())),
        find_edges,
        shard_size,
        weight,
    )
    return leaders.withColumnRenamed("node", "digest")


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["size"].to_numpy(), MAX_BATCH_BYTES):
            groups = batch["members"][row_slice]
            members, offsets = (
                groups.flatten(),
                lengths_to_offsets(groups.value_lengths().to_numpy()).tolist(),
            )
            shingle_sets = ShingleSets(members.field("text"), shingle_words)
            edges = [
                start + np.argwhere(shingle_sets.jaccard(start, end) >= threshold)
                for start, end in pairwise(offsets)
            ]
            yield build_spanning_forest(
                members.field("node").to_numpy(), *np.concatenate(edges).T
            )


def _with_source_document(occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the spans whose ``keys`` occur in multiple documents, with the smallest document id as ``source``."""
    id_ranges = occurrences.groupBy(*keys).agg(
        F.min("id").alias("source"), F.max("id").alias("last")
    )
    shared_keys = id_ranges.filter(F.col("source") < F.col("last")).drop("last")
    return lookup_join(occurrences, materialize(shared_keys), keys, "inner").select(
        *_SPAN_COLUMNS, "is_paragraph", "source"
    )


def _remove_repeats(texts: DataFrame, repeats: DataFrame, min_words: int) -> DataFrame:
    joined = texts.join(repeats, ROW_KEY, "left").withColumn(
        "has_text", F.isnotnull("text")
    )
    trim = partial(_trim_texts, min_words=min_words)
    trimmed = add_arrow_columns(
        joined, trim, _RESULT_SCHEMA, [whole_text(), F.coalesce("repeats", F.array())]
    )
    return trimmed.select(
        "doc_id",
        F.when(F.col("has_text"), F.col("text")).alias("text"),
        "n_words",
        "shared_words",
        "removed_words",
        "removed_spans",
        "source_ids",
    )


def _long_run_mask(
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    selected: np.ndarray,
    min_words: int,
) -> np.ndarray:
    """Return a mask of the ``selected`` word ranges that form contiguous runs of at least ``min_words`` words."""
    run_starts, run_ends = runs(
        coverage_mask(starts[selected], ends[selected], len(words)), words.offsets
    )
    in_long_run = selected.copy()
    in_long_run[selected] = (run_ends - run_starts)[
        np.searchsorted(run_starts, starts[selected], "right") - 1
    ] >= min_words
    return in_long_run


def _trim_texts(
    texts: pa.Array, repeats: pa.ListArray, min_words: int
) -> dict[str, object]:
    """Remove the spans that repeat an earlier document, along with their trailing whitespace."""
    words = TokenizedTexts.split(texts, WHITESPACE)
    spans = repeats.flatten()
    span_rows = np.repeat(np.arange(len(texts)), repeats.value_lengths().to_numpy())
    text_starts = words.byte_offsets[span_rows]
    word_starts, word_ends = (
        np.searchsorted(words.starts, text_starts + spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    is_later, is_paragraph = (
        spans.field(name).to_numpy(zero_copy_only=False)
        for name in ("is_later", "is_paragraph")
    )
    is_shared = ~is_paragraph | _long_run_mask(
        words, word_starts, word_ends, is_paragraph, min_words
    )
    is_removed = (is_later & ~is_paragraph) | _long_run_mask(
        words, word_starts, word_ends, is_later & is_paragraph, min_words
    )
    shared_mask, removed_mask = (
        coverage_mask(word_starts[mask], word_ends[mask], len(words))
        for mask in (is_shared, is_removed)
    )
    trimmed_rows, source_ids = np.unique(
        np.stack([span_rows, spans.field("source").to_numpy()])[:, is_removed], axis=1
    )

    word_starts, word_ends = runs(removed_mask, words.offsets)
    run_rows = words.owners(word_starts)
    starts = words.starts[word_starts]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[word_ends],
        words.byte_offsets[run_rows + 1],
    )
    data, offsets = get_text_buffers(texts)
    trimmed_data = np.delete(data, concat_ranges(starts, ends - starts))
    trimmed_offsets = offsets - lengths_to_offsets(
        np.bincount(run_rows, ends - starts, len(texts))
    )

    # Convert byte offsets to code point offsets by subtracting the number of preceding UTF-8 continuation bytes.
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    starts, ends, text_starts = (
        pos - np.searchsorted(continuations, pos)
        for pos in (starts, ends, offsets[run_rows])
    )
    return {
        "text": pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(trimmed_offsets), pa.py_buffer(trimmed_data)
        ),
        "n_words": np.diff(words.offsets),
        "shared_words": np.diff(lengths_to_offsets(shared_mask)[words.offsets]),
        "removed_words": np.diff(lengths_to_offsets(removed_mask)[words.offsets]),
        "removed_spans": group_values_by_row(
            run_rows,
            make_struct_array(start=starts - text_starts, end=ends - text_starts),
            len(texts),
        ),
        "source_ids": group_values_by_row(
            trimmed_rows, pa.array(source_ids), len(texts)
        ),
    }
