"""Row-wise channel operations: selecting, cleaning, averaging and unpivoting columns."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from heatrun.functions.readings import finite_or_null, row_mean, nullify_fault_value
from heatrun.functions.sql import (
    quote_identifier,
    quote_identifiers,
    inline_rows,
    text,
    with_columns,
)


def reading_columns(frame: DataFrame) -> list[str]:
    """Return the names of the floating-point columns in schema order."""
    return [name for name, dtype in frame.dtypes if dtype in ("double", "float")]


def nullify_non_finite(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every reading column."""
    return with_columns(
        frame,
        {
            name: finite_or_null(quote_identifier(name))
            for name in reading_columns(frame)
        },
    )


def blank_faults(frame: DataFrame) -> DataFrame:
    """Replace the fault sentinel value with null in every reading column."""
    return with_columns(
        frame,
        {
            name: nullify_fault_value(quote_identifier(name))
            for name in reading_columns(frame)
        },
    )


def columns_matching(frame: DataFrame, pattern: str) -> list[str]:
    """Return the column names that match a case-sensitive regular expression. The result may be empty."""
    return [name for name in frame.columns if re.search(pattern, name)]


def average_probes(
    frame: DataFrame, groups: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and, for each ``{output: pattern}``, the row-wise mean of the matching columns.

    Patterns may overlap. The mean is null if a group has no readings or no matching columns.
    """
    mean_exprs = (
        f"{row_mean(quote_identifiers(columns_matching(frame, pattern)))} AS {quote_identifier(output_col)}"
        for output_col, pattern in groups.items()
    )
    return frame.selectExpr(*quote_identifiers(keep), *mean_exprs)


def unpivot_channels(
    frame: DataFrame, keep: Sequence[str], channels: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot to long format: the ``keep`` columns, the column name in ``channel`` and its reading in ``value_col``."""
    return frame.selectExpr(
        *quote_identifiers(keep),
        inline_rows(
            {"channel": text(name), value_col: quote_identifier(name)}
            for name in channels
        ),
    )
