"""Check that the row comparison helper used by other tests detects differences."""

import math

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows

ROWS = {"key": ["a", "b"], "value": [1.0, None]}


def test_ignores_row_order_and_rounding_error():
    assert_same_rows(
        pa.table(ROWS), pa.table({"key": ["b", "a"], "value": [None, 1.0 + 1e-13]})
    )


@pytest.mark.parametrize(
    "other",
    [
        ROWS | {"value": [1.000001, None]},
        ROWS | {"value": [1.0, math.nan]},
        ROWS | {"value": [1, None]},
        ROWS | {"key": ["a", "B"]},
        {"key": ["a"], "value": [1.0]},
        {"key": ["a", "b"], "amount": [1.0, None]},
    ],
)
def test_detects_value_schema_and_row_count_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(ROWS), pa.table(other))
