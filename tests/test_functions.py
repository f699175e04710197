"""Test scalar expressions against manually calculated values."""

import math
from datetime import datetime

import pytest

from heatrun.functions import clocks, readings, statistics
from heatrun.functions.file_names import parse_log_start_time
from heatrun.functions.sql import double, floor_div, text
from heatrun.operators.channels import average_probes, blank_faults, nullify_non_finite
from heatrun.sources.log_text import parse_finite_number
from tests.support import collect_rows


def evaluate_expressions(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_parse_finite_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "1.5": 1.5,
        " +71.2\t": 71.2,
        "7.12E+01": 71.2,
        "-.5": -0.5,
        "5.": 5.0,
    }
    # Synthetic invalid cell values.
    invalid_cells = ["72F", "88d", "", "NaN", "inf", "1e999", "0x1p3", "1.5\n", "1 5"]
    assert evaluate_expressions(
        spark, *(parse_finite_number(text(cell)) for cell in valid_cases)
    ) == list(valid_cases.values())
    assert evaluate_expressions(
        spark, *(parse_finite_number(text(cell)) for cell in invalid_cells)
    ) == [None] * len(invalid_cells)


def test_clock_parsing_and_formatting(spark):
    cases = {
        "0:0:0": 0,
        "23:59:59": 86399,
        "9:05:7": 32707,
        "24:00:00": None,
        "0:60:0": None,
        "1:2": None,
    }
    assert evaluate_expressions(
        spark, *(clocks.clock_seconds(text(clock)) for clock in cases)
    ) == list(cases.values())
    cases = {
        "55:50.5": 3_350_500_000,
        "0:0.000001": 1,
        "60:00.0": None,
        "1:2": None,
        "1:2.1234567": None,
    }
    assert evaluate_expressions(
        spark, *(clocks.parse_minute_clock_micros(text(clock)) for clock in cases)
    ) == list(cases.values())
    cases = {
        "0": "00:00:00",
        "86399": "23:59:59",
        "86400": "00:00:00",
        "-1": "23:59:59",
    }
    assert evaluate_expressions(spark, *map(clocks.format_clock, cases)) == list(
        cases.values()
    )
    assert evaluate_expressions(
        spark, *map(clocks.day_fraction_seconds, ["0.5D", "0.9999999D", "45000.25D"])
    ) == [43200, 0, 21600]


def test_parse_log_start_time_requires_valid_timestamp_in_file_name(spark):
    timestamps = [
        "2024-02-29-23-59-59",
        "2025-02-29-00-00-00",
        "2025-01-01-24-00-00",
        "2025-01-01-00-00-60",
    ]
    file_names_df = spark.createDataFrame(
        [(f"LogFile_{timestamp}.csv",) for timestamp in timestamps], "file_name string"
    )
    assert collect_rows(file_names_df.selectExpr(parse_log_start_time())) == [
        (datetime(2024, 2, 29, 23, 59, 59),),
        (None,),
        (None,),
        (None,),
    ]


def test_round_half_even_tolerates_floating_point_error(spark):
    values = [0.125, 0.135, 1.015, 2.675, 0.125 + 1e-12, 0.125001]
    results = evaluate_expressions(
        spark, *(readings.round_half_even(double(value), 2) for value in values)
    )
    assert results == [0.12, 0.14, 1.02, 2.68, 0.12, 0.13]


def test_floor_div_and_cooling_percent(spark):
    assert evaluate_expressions(
        spark, *(floor_div(value, 60) for value in ("59", "60", "-1", "-61"))
    ) == [0, 1, -1, -2]
    assert evaluate_expressions(
        spark,
        readings.cooling_percent("200D", "150D"),
        readings.cooling_percent("0D", "1D"),
    ) == [25, None]


@pytest.mark.parametrize("t", [0.0, 0.3, -2.5, 400.0])
def test_p_values_match_closed_form_solutions(spark, t):
    results = evaluate_expressions(
        spark, *(statistics.two_sided_p_value(double(t), dof) for dof in ("1L", "2L"))
    )
    assert results == pytest.approx(
        [1 - 2 / math.pi * math.atan(abs(t)), 1 - abs(t) / math.sqrt(2 + t * t)],
        rel=1e-9,
    )


def test_average_probes_skips_missing_readings_and_escapes_column_names(spark):
    sheet_df = spark.createDataFrame(
        [(1, 10.0, 20.0), (2, 10.0, math.nan), (3, math.inf, -190.504)],
        ["n", "21.174 Ave. (C)", "21.174 `b`"],
    )
    averaged_df = average_probes(
        blank_faults(nullify_non_finite(sheet_df)),
        {"a.b": r"^21\.174", "none": "^x"},
        keep=["n"],
    )
    assert collect_rows(averaged_df) == [
        (1, 15.0, None),
        (2, 10.0, None),
        (3, None, None),
    ]
