"""Expressions for parsing, validating and computing on temperature readings."""

from collections.abc import Iterable

from heatrun.functions.sql import double, text
from heatrun.rig import FAULT_VALUE

DECIMAL_PATTERN = r"\A[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"


def is_finite(value: str) -> str:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return f"(abs({value}) < double('Infinity'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null. Spark would otherwise sort NaN above every number."""
    return f"if({is_finite(value)}, {value}, NULL)"


def nullify_fault_value(value: str) -> str:
    """Replace the fault sentinel value with null."""
    return f"nullif({value}, {double(FAULT_VALUE)})"


def parse_decimal(cell: str) -> str:
    """Parse a decimal string as a double; null if malformed. A plain cast would accept ``72F`` and ``NaN``.

    An exponent that overflows gives infinity, so pass the result through :func:`finite_or_null`.
    """
    return f"if({cell} RLIKE {text(DECIMAL_PATTERN)}, try_cast({cell} AS double), NULL)"


def count_non_null(values: Iterable[str]) -> str:
    """Count the non-null values within a row."""
    return (
        "(" + (" + ".join(f"int({value} IS NOT NULL)" for value in values) or "0") + ")"
    )


def row_mean(values: Iterable[str]) -> str:
    """Return the mean of a row's non-null values; null if there are none."""
    values = list(values)
    total = " + ".join(f"coalesce({value}, 0D)" for value in values) or "0D"
    return f"try_divide({total}, {count_non_null(values)})"


def median_of_sorted(sorted_values: str) -> str:
    """Return the median of a sorted array that contains no nulls; null if it is empty."""
    lower = f"get({sorted_values}, int((size({sorted_values}) - 1) div 2))"
    upper = f"get({sorted_values}, int(size({sorted_values}) div 2))"
    return f"({lower} / 2 + {upper} / 2)"


def cooling_percent(control: str, coated: str) -> str:
    """Return how much cooler the coated specimen is, as a percentage of its control; null if the control is zero."""
    return f"try_divide(100 * ({control} - {coated}), {control})"


def round_half_even(value: str, places: int) -> str:
    """Round half to even, first rounding to nine decimals so summation order cannot affect ties."""
    return f"bround(bround({value}, 9), {places})"
