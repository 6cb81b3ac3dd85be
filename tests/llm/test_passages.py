"""Tests for passage-level deduplication against a brute-force reference."""

from __future__ import annotations

import re
import textwrap
from collections import defaultdict
from itertools import groupby, pairwise

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    replace_random_words,
)
from tests.llm.plain_simhash import reference_connected_components
from tests.support import assert_same_rows, read_table
from tunelake.llm.minhash import BandingConfig, tune_bands
from tunelake.llm.passages import remove_repeated_passages


def make_shingles(words):
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def get_long_run_positions(positions):
    runs = (
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return {pos for run in runs if len(run) >= 50 for pos in run}


def reference_passage_removal(rows):
    """Yield each row's id, remaining text, and total, shared and removed word counts."""
    tokens = [list(re.finditer(r"\S+\s*", text or "", re.ASCII)) for _, text in rows]
    words = [
        tuple(token[0].encode().lower().strip() for token in doc_tokens)
        for doc_tokens in tokens
    ]
    windows = defaultdict(list)
    paragraphs = defaultdict(list)
    lines = set()
    for row_idx, doc_words in enumerate(words):
        for pos in range(len(doc_words) - 49):
            windows[doc_words[pos : pos + 50]].append((row_idx, range(pos, pos + 50)))
        line_ends = [
            pos + 1 for pos, token in enumerate(tokens[row_idx]) if "\n" in token[0]
        ]
        paragraph_breaks = [
            pos + 1
            for pos, token in enumerate(tokens[row_idx])
            if token[0].count("\n") > 1
        ]
        spans = set(pairwise(sorted({0, *line_ends, len(doc_words)})))
        lines.update(doc_words[start:end] for start, end in spans)
        long_line_bounds = {
            0,
            len(doc_words),
            *(pos for start, end in spans if end - start >= 50 for pos in (start, end)),
        }
        for bounds in (long_line_bounds, {*long_line_bounds, *paragraph_breaks}):
            spans.update(
                (start, end)
                for start, end in pairwise(sorted(bounds))
                if end - start >= 50
            )
        for start, end in spans:
            paragraphs[doc_words[start:end]].append((row_idx, range(start, end)))

    shingle_sets = [make_shingles(paragraph) for paragraph in paragraphs]
    is_line = [paragraph in lines for paragraph in paragraphs]
    is_long = [len(paragraph) >= 50 for paragraph in paragraphs]

    def is_similar(left, right):
        is_comparable = (is_line[left] and is_line[right]) or (
            is_long[left] and is_long[right]
        )
        return is_comparable and jaccard(shingle_sets[left], shingle_sets[right]) >= 0.8

    roots = reference_connected_components(list(range(len(shingle_sets))), is_similar)
    clusters = defaultdict(list)
    for paragraph_idx, occurrences in enumerate(paragraphs.values()):
        clusters[roots[paragraph_idx]] += occurrences

    ranks = [2**63 if doc_id is None else doc_id for doc_id, _ in rows]
    shared = defaultdict(set)
    removed = defaultdict(set)
    for groups in (windows, clusters):
        repeated_positions = defaultdict(set)
        removable_positions = defaultdict(set)
        for occurrences in groups.values():
            if len(doc_ranks := {ranks[row_idx] for row_idx, _ in occurrences}) > 1:
                for row_idx, span in occurrences:
                    repeated_positions[row_idx].update(span)
                    removable_positions[row_idx].update(
                        span if ranks[row_idx] > min(doc_ranks) else ()
                    )
        for row_idx in repeated_positions:
            shared[row_idx] |= get_long_run_positions(repeated_positions[row_idx])
            removed[row_idx] |= get_long_run_positions(removable_positions[row_idx])
    for row_idx, (doc_id, text) in enumerate(rows):
        retained_text = "".join(
            token[0]
            for pos, token in enumerate(tokens[row_idx])
            if pos not in removed[row_idx]
        )
        output_text = (
            text[: tokens[row_idx][0].start()] + retained_text
            if tokens[row_idx]
            else text
        )
        yield doc_id, output_text, len(words[row_idx]), len(shared[row_idx]), len(
            removed[row_idx]
        )


def select_removal_stats(result_df):
    return result_df.select(
        "doc_id", "text", "n_words", "shared_words", "removed_words"
    )


@pytest.mark.usefixtures("large_scale_plans")
def test_matches_reference_on_edge_cases_and_near_duplicates(spark):
    near_duplicates = [
        f"{generate_text(i, 8)}\n{replace_random_words(generate_text('crowd', 90), i, i % 4)}\né"
        for i in range(90)
    ]
    shared_passages = [generate_text("pasted", 45 + i % 9).upper() for i in range(40)]
    texts_with_passage = [
        f"ü {generate_text(i, i)} {passage} {generate_text(-i, 99)}"
        for i, passage in enumerate(shared_passages)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *near_duplicates,
                *texts_with_passage,
                LONG_TEXT[-700:],
                "la " * 200,
                "la " * 60,
                "lu " * 200,
            ],
            100,
        ),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows)),
        min_recall=0.99999,
        shard_size=8,
    )
    assert_same_rows(select_removal_stats(result_df), reference_passage_removal(rows))


def test_removes_50_word_repeat_within_paragraph_but_keeps_49_word_repeat(spark):
    long_passage = generate_text("long enough", 50)
    short_passage = generate_text("too short", 49)
    prefix = f"é😀 {generate_text('before', 200)} "
    suffix = f"{generate_text('after', 200)} {short_passage} x"
    rows = [
        (7, f"{prefix}{long_passage} {suffix}"),
        (3, f"{short_passage} y {long_passage} z"),
    ]
    later_doc, first_doc = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .orderBy("doc_id", ascending=False)
        .collect()
    )
    assert (later_doc.text, later_doc.source_ids) == (prefix + suffix, [3])
    assert [tuple(span) for span in later_doc.removed_spans] == [
        (len(prefix), len(prefix) + len(long_passage) + 1)
    ]
    assert (
        first_doc.text,
        first_doc.shared_words,
        first_doc.removed_spans,
        first_doc.source_ids,
    ) == (rows[1][1], 50, [], [])


def test_removes_every_occurrence_in_later_documents(spark):
    passage = generate_text("passage", 55)
    rows = [
        (1, f"x {passage} y"),
        (2, f"{passage} z " * 6),
        (2, f"{passage} z {passage}"),
    ]
    rows += [(0, "la " * 50), (3, ("la " * 60 + "x ") * 2)]
    assert_same_rows(
        select_removal_stats(remove_repeated_passages(make_documents_df(spark, rows))),
        reference_passage_removal(rows),
    )


def test_keeps_transitively_similar_paragraphs_only_in_first_document(spark):
    words = generate_text("chain", 60).split()
    texts = []
    for pos in (0, 20, 30, 40):
        words[pos] = "changed"
        texts.append(" ".join(words))
    assert (
        jaccard(make_shingles(texts[0].split()), make_shingles(texts[2].split())) < 0.8
    )
    result_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    ).select("doc_id", "text", "source_ids")
    assert_same_rows(
        result_df, [(0, texts[0], []), (1, "", [0]), (2, "", [0]), (3, "", [0])]
    )


def test_removes_edited_multiline_passages_but_keeps_isolated_short_line(spark):
    def replace_words_at(text, *positions):
        return " ".join(
            "changed" if pos in positions else word
            for pos, word in enumerate(text.split())
        )

    def surround_with_filler(seed, passage="", separator="\n"):
        return separator.join(
            filter(
                None,
                [
                    generate_text((seed, "before"), 40),
                    passage,
                    generate_text((seed, "after"), 40),
                ],
            )
        )

    first_line = generate_text("first", 24)
    second_line = generate_text("second", 24)
    isolated_line = generate_text("lone", 49)
    paragraph = generate_text("wrapped", 98)
    opening = generate_text("opening", 25)
    middle = generate_text("middle", 44)
    closing = generate_text("closing", 25)
    texts = [
        surround_with_filler(0, isolated_line),
        surround_with_filler(1, f"{first_line}\nthe end\n{second_line}"),
        surround_with_filler(
            2, f"{replace_words_at(first_line, 23)}\nthe end\n{second_line}"
        )
        + f"\n{isolated_line}",
        surround_with_filler(3, f"{replace_words_at(first_line, 23)}\n{second_line}"),
        paragraph,
        surround_with_filler(
            5, textwrap.fill(replace_words_at(paragraph, 49), 60), "\n\n"
        ),
        f"{opening}\n{middle}\n{closing}",
        f"{opening}\n{replace_words_at(middle, 22)}\n{closing}",
        surround_with_filler(8, f"{isolated_line} too"),
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(
        select_removal_stats(result_df),
        reference_passage_removal(list(enumerate(texts))),
    )
    modified_df = result_df.filter("removed_words > 0 OR size(source_ids) > 0").select(
        "doc_id", "text", "source_ids"
    )
    expected = [
        (2, f"{surround_with_filler(2)}\n{isolated_line}", [1]),
        (5, surround_with_filler(5, separator="\n\n"), [4]),
        (7, "", [6]),
    ]
    assert_same_rows(modified_df, [*expected, (8, surround_with_filler(8), [0])])


def test_tuned_bands_reach_target_recall_at_similarity_threshold():
    banding = BandingConfig(
        50, 5, *tune_bands(threshold=0.8, min_recall=0.99, max_bands=8)
    )
    num_collisions = 0
    for trial in range(1000):
        words = [f"w{trial}x{pos}" for pos in range(104)]
        assert jaccard(make_shingles(words[:94]), make_shingles(words[10:])) == 0.8
        units = banding.units(
            pa.array([" ".join(words[:94]), " ".join(words[10:])])
        ).to_pylist()
        left_buckets, right_buckets = (
            set(unit["buckets"]) for unit in units if unit["is_paragraph"]
        )
        num_collisions += bool(left_buckets & right_buckets)
    assert num_collisions >= 985


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
