"""Tests for numeric cell parsing. The malformed cells are synthetic test data."""

import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DecimalType, IntegerType

from shiftgauge.functions.cells import parse_numeric_cell, is_missing, is_number
from shiftgauge.operators.execution import literal_frame

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def evaluate(spark, cells, expression):
    df = literal_frame(spark, [{"cell": cell} for cell in cells], "cell string")
    return dict(df.repartition(1).select("cell", expression).collect())


def test_integers_are_truncated_toward_zero(spark):
    expected = {
        "180.0": 180,
        " 180.7 ": 180,
        "-180.7": -180,
        "-.9": 0,
        "1.807e2": 180,
        "+18E1": 180,
        "0." + "9" * 50: 0,
        "1." + "9" * 50 + "e1": 19,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "-2147483648": -(2**31),
        "0" * 80 + "7": 7,
    }
    assert (
        evaluate(spark, expected, parse_numeric_cell("cell", IntegerType())) == expected
    )


def test_decimals_round_half_up_without_double_rounding(spark):
    expected = {
        "4.555": Decimal("4.56"),
        "-4.555": Decimal("-4.56"),
        "4.554" + "9" * 50: Decimal("4.55"),
        "8.2e-01": Decimal("0.82"),
        "5e-3": Decimal("0.01"),
        "9.994": Decimal("9.99"),
        "9.995": None,
    }
    assert (
        evaluate(spark, expected, parse_numeric_cell("cell", DecimalType(3, 2)))
        == expected
    )


@pytest.mark.parametrize("data_type", [IntegerType(), DecimalType(5, 2)])
def test_extreme_exponents_do_not_raise(spark, data_type):
    expected = {
        "1e2147483647": None,
        "1e99999999999": None,
        "1e-99999999999": 0,
        "0e999": 0,
    }
    assert evaluate(spark, expected, parse_numeric_cell("cell", data_type)) == expected


def test_rejects_malformed_numbers_even_if_castable(spark):
    cells = [
        "4.4d",
        "Infinity",
        "\t4",
        "4\n",
        "４２",
        "0,82",
        "1e",
        ".",
        "1" * 20_000 + "x",
    ]
    assert set(evaluate(spark, cells, is_number("cell")).values()) == {False}
    assert set(
        evaluate(spark, cells, parse_numeric_cell("cell", DecimalType(5, 2))).values()
    ) == {None}


def test_detects_missing_cells(spark):
    missing = dict.fromkeys([None, "", "  ", "NA", " n/a ", "nAn", "Null"], True)
    expected = missing | dict.fromkeys(["0", "none", "\t", "NA\n", "N A"], False)
    assert evaluate(spark, expected, is_missing("cell")) == expected


def parse_reference_value(cell: str, step: str, rounding: str, min_value, max_value):
    if not re.fullmatch(NUMBER_PATTERN, cell.strip(" ")):
        return None
    number = Decimal(cell)
    if not -(10**12) < number < 10**12:
        return None
    value = number.quantize(Decimal(step), rounding, Context(prec=100))
    return value if min_value <= value <= max_value else None


CELL_STRATEGY = st.one_of(
    st.from_regex(
        r" ?[+-]?[0459]{0,4}\.?[0459]{0,30}([eE][+-]?[0-9]{1,2})? ?", fullmatch=True
    ),
    st.text("0123456789.eE+- ", max_size=6),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(CELL_STRATEGY, min_size=40, max_size=80))
def test_parsed_values_match_python_decimal(spark, cells):
    limit = Decimal("999.99")
    assert evaluate(spark, cells, parse_numeric_cell("cell", DecimalType(5, 2))) == {
        cell: parse_reference_value(cell, "0.01", ROUND_HALF_UP, -limit, limit)
        for cell in cells
    }
    assert evaluate(spark, cells, parse_numeric_cell("cell", IntegerType())) == {
        cell: parse_reference_value(cell, "1", ROUND_DOWN, -(2**31), 2**31 - 1)
        for cell in cells
    }
