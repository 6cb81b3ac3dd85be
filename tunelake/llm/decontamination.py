"""Benchmark decontamination: detect benchmark text in a corpus to keep test data out of the training set."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import (
    TokenizedTexts,
    group_values_by_row,
    hash_ranges,
    concat_ranges,
    runs,
    make_struct_array,
)
from tunelake.llm.rows import add_arrow_columns, repartition_if_small, whole_text
from tunelake.llm.wu_manber import PatternSet
from tunelake.operators.skew import lookup_join
from tunelake.operators.unions import union_all
from tunelake.sources.files import materialize

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_HITS_SCHEMA = f"n_words bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    min_hit_percent: float = 5,
    bytes_per_pass: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark_df``, which has ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. An n-gram is
    ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. The added columns are
    ``n_words``; ``hit_spans``, the word ranges covered by matching n-grams; ``n_hit``, the number of words in those
    ranges; ``item_ids``, the matched items, sorted as strings; and ``contaminated``, which is true if there are hits
    and they cover at least ``min_hit_percent`` of the words.

    Null and empty texts on either side have no words and no hits. An item with a null id produces hits but is not
    listed, and duplicate ids are listed once. Documents are never truncated, and duplicates are scanned
    independently. An empty corpus returns an empty result, and an empty benchmark produces no hits. Other columns,
    including ids, are passed through unread, but any with the same name as an added column are overwritten.

    The benchmark is sent to the tasks in partitions of about ``bytes_per_pass``, with one corpus scan per partition.
    No shuffle is needed if it fits in a single partition.
    """
    if not 0 < window_words < 256:
        raise ValueError("A window has between 1 and 255 words.")
    rows_df = repartition_if_small(documents_df).select(F.struct("*").alias("row"))
    text = whole_text("row.text")
    indexes = (
        _BenchmarkIndex(items, window_words)
        for items in _partition_benchmark(benchmark_df, bytes_per_pass)
    )
    scan_dfs = (
        add_arrow_columns(rows_df, index.scan, _HITS_SCHEMA, [text])
        for index in indexes
    )
    hits_df = _merge_scans(scan_dfs, F.sha2(text, 256))

    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    flagged_df = hits_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )
    added_columns = flagged_df.drop("row").columns
    return flagged_df.withColumn("row", F.col("row").dropFields(*added_columns)).select(
        "row.*", *added_columns
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags with these ``options`` and return the rest unchanged."""
    flagged_df = find_contamination(
        documents_df.select(F.struct("*").alias("document"), "text"),
        benchmark_df,
        **options,
    )
    return flagged_df.filter(~F.col("contaminated")).select("document.*")


def _partition_benchmark(
    benchmark_df: DataFrame, bytes_per_pass: int
) -> Iterator[pa.Table]:
    items_df = benchmark_df.select(
        F.col("item_id").cast("string").alias("item_id"), whole_text().alias("text")
    )
    num_partitions = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / bytes_per_pass
    )
    for partition in range(num_partitions):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions)) == partition
        ).distinct().toArrow()


def _merge_scans(scan_dfs: Iterator[DataFrame], digest: Column) -> DataFrame:
    """Merge the hits from all later scans into the first, using the text ``digest`` as the join key."""
    first_df = next(scan_dfs)
    other_dfs = [
        materialize(
            scan_df.filter(F.size("hit_spans") > 0).select(
                digest.alias("digest"), "hit_spans", "item_ids"
            )
        )
        for scan_df in scan_dfs
    ]
    if not other_dfs:
        return first_df
    aggregations = [
        F.flatten(F.collect_set(name)).alias(f"more_{name}")
        for name in ("hit_spans", "item_ids")
    ]
    joined_df = lookup_join(
        materialize(first_df.withColumn("digest", digest)),
        materialize(union_all(other_dfs).groupBy("digest").agg(*aggregations)),
        ["digest"],
    )
    spans, item_ids = (
        F.concat(name, F.coalesce(f"more_{name}", F.array()))
        for name in ("hit_spans", "item_ids")
    )
    return joined_df.select(
        "row",
        "n_words",
        _merge_spans(spans).alias("hit_spans"),
        F.sort_array(F.array_distinct(item_ids)).alias("item_ids"),
    )


def _merge_spans(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span["start"] <= last_span["end"], merged_spans).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(_SPANS_TYPE), merge_span)


class _BenchmarkIndex:
    """N-gram index over a partition of benchmark items.

    Each n-gram length has its own Wu-Manber tables, since one short item would otherwise limit every shift distance.
    """

    def __init__(self, items: pa.Table, window_words: int):
        items = items.sort_by("item_id")
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self._item_ids = encoded_ids.dictionary
        self._id_numbers = encoded_ids.indices.fill_null(-1).to_numpy()
        self._words = TokenizedTexts.split(items["text"].combine_chunks(), _SEPARATORS)
        hashes = self._words.hashes()
        word_counts = np.diff(self._words.offsets)
        lengths = np.minimum(word_counts, window_words)
        self._pattern_sets = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = concat_ranges(
                self._words.offsets[:-1][lengths == length],
                word_counts[lengths == length] - length + 1,
            )
            # Deduplicate repeated n-grams within each item.
            ngram_keys = hash_ranges(
                hashes, starts, starts + length
            ) + self._words.owners(starts).view(np.uint64)
            starts = starts[np.unique(ngram_keys, return_index=True)[1]]
            self._pattern_sets.append(PatternSet(self._words, hashes, starts, length))

    def scan(self, texts: pa.Array) -> dict[str, object]:
        words = TokenizedTexts.split(texts, _SEPARATORS)
        hashes = words.hashes()
        hit_mask = np.zeros(len(words), bool)
        matches = [np.empty((0, 2), np.int64)]
        for pattern_set in self._pattern_sets:
            for text_starts, item_starts in pattern_set.find(words, hashes):
                hit_mask[text_starts[:, None] + np.arange(pattern_set.length)] = True
                pairs = np.column_stack(
                    [
                        words.owners(text_starts),
                        self._id_numbers[self._words.owners(item_starts)],
                    ]
                )
                matches.append(np.unique(pairs[pairs[:, 1] >= 0], axis=0))
        match_rows, item_indices = np.unique(np.concatenate(matches), axis=0).T
        starts, ends = runs(hit_mask, words.offsets)
        span_rows = words.owners(starts)
        spans = make_struct_array(
            start=starts - words.offsets[span_rows], end=ends - words.offsets[span_rows]
        )
        return {
            "n_words": np.diff(words.offsets),
            "hit_spans": group_values_by_row(span_rows, spans, len(texts)),
            "item_ids": group_values_by_row(
                match_rows, self._item_ids.take(item_indices), len(texts)
            ),
        }
