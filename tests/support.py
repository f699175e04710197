"""Test helpers for comparing results and temporarily overriding session settings."""

import math
from pathlib import Path

from heatrun import settings

# Thresholds low enough for a few hundred rows to exercise the code paths for very large runs and tables.
SMALL_LIMIT_SETTINGS = {
    settings.BLOCK_ROWS_KEY: 256,
    settings.TASK_ROWS_KEY: 20,
    settings.BROADCAST_ROWS_KEY: 0,
    settings.FAN_IN_KEY: 8,
}

session_settings = settings.overridden


def snapshot_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def collect_rows(frame):
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a relative or absolute tolerance of 1e-9."""
    actual, expected = list(actual), list(expected)
    float_indices = {
        index
        for row in actual + expected
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        return repr(
            [value for index, value in enumerate(row) if index not in float_indices]
        )

    def values_match(a, b):
        return a == b or (
            isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
