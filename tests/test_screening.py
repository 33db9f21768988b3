"""Test screening flags at their boundary values against hand-computed results."""

import math

from aquagrade.jobs import screening
from tests.building import TableBuilder
from tests.comparing import collect_rows


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(tuple(row.values()) for row in collect_rows(df))


def test_submission_percentiles_use_strict_comparison_and_require_ten_values(
    spark, tmp_path
):
    tables = TableBuilder()
    for i, value in enumerate([1.0, 1.0, *map(float, range(3, 21))]):
        tables.sample(value=value, name=f"n{i}", station=1)
    tables.sample(kind="QLQD", value=99.0)
    tables.sample(value=math.inf)
    tables.sample(value=99.0, status="Final")
    for value in range(9):
        tables.sample(value=float(value), sub="too few")
    assert collect_sorted_tuples(
        screening.submission_percentile_flags(spark, tables.write(tmp_path))
    ) == [
        ("n0", "Lowest10%SubmValues", 20),
        ("n1", "Lowest10%SubmValues", 20),
        ("n18", "Highest90%SubmValues", 20),
        ("n19", "Highest90%SubmValues", 20),
        ("n19", "Highest95%SubmStnValues", 20),
        ("n19", "Highest95%SubmValues", 20),
    ]


def test_ambient_percentiles_use_only_final_results_graded_a_or_b(spark, tmp_path):
    tables = TableBuilder()
    for value, grade in [
        *((n, "AB"[n % 2]) for n in range(1, 101)),
        (1000, "C"),
        (1000, None),
    ]:
        tables.sample(value=float(value), status="Final")
        tables.rows["results"][-1]["agency_dql"] = grade
    for value in (1, 2, 5, 6, 95, 96, 99, 100):
        tables.sample(value=float(value), name=f"at {value:03d}")
    tables.sample("without ambient values", value=1000.0)
    assert collect_sorted_tuples(
        screening.ambient_percentile_flags(spark, tables.write(tmp_path))
    ) == [
        ("at 001", "Lowest1%AmbientValues", 100),
        ("at 001", "Lowest5%AmbientValues", 100),
        ("at 002", "Lowest5%AmbientValues", 100),
        ("at 005", "Lowest5%AmbientValues", 100),
        ("at 096", "Highest95%AmbientValues", 100),
        ("at 099", "Highest95%AmbientValues", 100),
        ("at 100", "Highest95%AmbientValues", 100),
        ("at 100", "Highest99%AmbientValues", 100),
    ]


def test_limit_flag_audit_reports_missing_and_unfounded_flags(spark, tmp_path):
    tables = TableBuilder()
    limits = {
        "range_low": 0.0,
        "range_high": 100.0,
        "standard_high": 10.0,
        "lenient_high": 20.0,
    }
    tables.add("char_limits", char_id="ec", standard_low=math.nan, **limits)
    tables.sample(value=10.0, name="on the limit", flags=("ViolatesWQStandard",) * 2)
    tables.sample(
        value=15.0, name="rightly flagged", flags=("ViolatesWQStandard", "Other")
    )
    tables.sample(value=101.0, name="high", flags=("ViolatesWQStandard",))
    tables.sample("no limits", value=-5.0, flags=("OutOfRange",))
    tables.sample(value=-1.0, name="low")
    tables.rows["results"][-1]["loq"] = 0.5
    assert collect_sorted_tuples(
        screening.limit_flag_audit(spark, tables.write(tmp_path))
    ) == [
        ("high", "OverUpRange", "missing", "ec", 101.0),
        ("high", "ViolatesLessProtectiveWQStandard", "missing", "ec", 101.0),
        ("low", "BelowLOQ", "missing", "ec", -1.0),
        ("low", "OutOfRange", "missing", "ec", -1.0),
        ("on the limit", "ViolatesWQStandard", "unfounded", "ec", 10.0),
    ]
