"""Tests for the array helpers against pure-Python equivalents."""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tunelake.llm.arrays import TokenizedTexts, slice_by_size, hash_ranges

TEXTS = st.lists(st.text("aAb \n\x00é", max_size=30), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_match_builtin_split_and_map_one_to_one_to_hashes(texts):
    tokenized = TokenizedTexts.split(pa.array(["skipped", *texts])[1:], b" \n")
    tokens = [
        tokenized.data[start:end].tobytes()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    tokens_by_text = [tokens[start:end] for start, end in pairwise(tokenized.offsets)]
    assert tokens_by_text == [text.encode().lower().split() for text in texts]
    hashes = tokenized.hashes()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_range_hashes_depend_on_content_and_order_but_not_offset():
    text = "a b a b b a a b a"
    spans = np.array(list(combinations(range(10), 2)))
    hashes = hash_ranges(
        TokenizedTexts.split(pa.array([text]), b" ").hashes(), *spans.T
    )
    contents = [tuple(text.split()[start:end]) for start, end in spans]
    assert len(set(contents)) == len(set(hashes)) == len(set(zip(contents, hashes)))
    shifted = TokenizedTexts.split(pa.array(["other words", text]), b" ")
    assert hash_ranges(shifted.hashes(), *(spans + 2).T).tolist() == hashes.tolist()


def test_slice_by_size_covers_all_items_and_isolates_oversized_item():
    assert list(slice_by_size(np.array([3, 3, 0, 20, 6, 1]), 6)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
        slice(5, 6),
    ]
