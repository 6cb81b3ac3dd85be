"""Round-trip tests for tokenization, Elias-Fano encoding and token files."""

from __future__ import annotations

import zlib
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tests.support import assert_same_rows, read_table
from tunelake.llm import elias_fano


def reference_token_ids(path, texts, eos_id):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def generate_edge_case_texts():
    fragments = [
        *"aZé7.,!'\"|<>\x00\x1c",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        " ",
        " ",
        "　",
        "\u0085",
        "́",
    ]
    fragments += [
        "'s",
        "'ll",
        "ΟΣ",
        "İ",
        "日本",
        "😀",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4000)]


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40)),
    st.integers(1, 90),
    st.data(),
)
def test_elias_fano_round_trips_any_slice(values, repeats, data):
    values = sorted(values * repeats)
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert (
        len(encoded) == len(values)
        and encoded.select(start, stop).tolist() == values[start:stop]
    )


def test_elias_fano_size_is_near_optimal():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    assert (
        8 * len(elias_fano.encode(boundaries)) / len(boundaries) < np.log2(1000) + 2.2
    )
    with pytest.raises(ValueError, match="ascending"):
        elias_fano.encode(boundaries[::-1])
