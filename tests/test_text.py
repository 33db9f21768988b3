"""Tests for number formatting and for parsing dates and upload lines."""

import math
import random
import struct
from datetime import datetime
from decimal import Decimal

import pytest

from aquagrade.functions.text import parse_start_time, plain_decimal, rounded_decimal
from aquagrade.operators.uploads import parse_lines
from tests.comparing import collect_as_map, collect_rows


@pytest.fixture(scope="module")
def numbers(spark) -> list[dict]:
    rng = random.Random(1)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    values += [
        rng.uniform(-1, 1) * 10.0 ** rng.randrange(-12, 22) for _ in range(20_000)
    ]
    values += [round(rng.uniform(-1e4, 1e4), rng.randrange(-3, 5)) for _ in range(3000)]
    values += [1e-3, 1e7, 1e15, 2.0**63, 1e23, 0.9999999999999999, 1234567890123445.0]
    values += [
        5e-324 * rng.randrange(1, 2**bits) for bits in range(1, 54) for _ in range(40)
    ]
    finite_rows = [(x,) for x in (*values, -5e-324) if math.isfinite(x) and x != 0]
    formatted_cols = {"plain": plain_decimal("x"), "rounded": rounded_decimal("x")}
    return collect_rows(
        spark.createDataFrame(finite_rows, "x double").withColumns(formatted_cols)
    )


def test_plain_decimal_round_trips_exactly(numbers):
    for row in numbers:
        assert row["plain"] == f"{Decimal(row['plain']).normalize():f}"
        assert float(row["plain"]) == row["x"]


def test_rounded_decimal_rounds_to_15_significant_digits(numbers):
    for row in numbers:
        assert row["rounded"] == format(Decimal(f"{row['x']:.14e}").normalize(), "f")


def test_smallest_subnormal_keeps_15_significant_digits(numbers):
    rounded_by_value = {row["x"]: row["rounded"] for row in numbers}
    assert rounded_by_value[5e-324] == f"0.{'0' * 323}494065645841247"


def test_formats_null_nan_infinity_and_signed_zero(spark):
    values = [(x,) for x in (None, math.nan, math.inf, -math.inf, 0.0, -0.0)]
    df = spark.createDataFrame(values, "x double")
    formatted_df = df.select(plain_decimal("x"), rounded_decimal("x"))
    plain, rounded = zip(*formatted_df.collect(), strict=True)
    assert plain == (None, "NaN", "Inf", "-Inf", "0", "-0")
    assert rounded == (None, None, "Inf", "-Inf", "0", "0")


def test_parse_start_time_truncates_to_date(spark):
    expected = {
        "8/3/2013": datetime(2013, 8, 3),
        "08/13/2013 10:30": datetime(2013, 8, 13),
        "2/29/2000junk": datetime(2000, 2, 29),
        "1/1/0001": datetime(1, 1, 1),
        **dict.fromkeys(
            ("2/29/1900", "0/1/2013", "1/1/0000", "8/3/13", "junk", "", None)
        ),
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        collect_as_map(df.withColumn("time", parse_start_time("text")), "text", "time")
        == expected
    )


def test_long_upload_lines_are_parsed_without_truncation(spark):
    text = 'x",' * 200_000
    line = '"{}",s,FM,8/3/2013,7'.format(text.replace('"', '""'))
    parsed_df = parse_lines(
        spark.createDataFrame([(line,), (line[1:],)], "raw_line string")
    )
    assert collect_as_map(parsed_df, "line_status", "activity_id") == {
        "ok": text,
        "malformed": None,
    }
