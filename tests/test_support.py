"""Tests for ``assert_same_rows``, the row comparison helper that the other tests rely on."""

import math

import pytest

from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("actual", "expected"),
    [
        ([(1,)], [(1,), (1,)]),
        ([(1,), (1,), (2,)], [(1,), (2,), (2,)]),
        ([(None,)], [("",)]),
        ([(0,)], [(False,)]),
        ([(1.0,)], [(1.000001,)]),
        ([(math.nan,)], [(None,)]),
        ([(1, 2)], [(1,)]),
    ],
)
def test_detects_row_mismatches(actual, expected):
    with pytest.raises(AssertionError):
        assert_same_rows(actual, expected)


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows(
        [("b", 0.1 + 0.2), (None, math.nan)], [(None, math.nan), ("b", 0.3)]
    )
