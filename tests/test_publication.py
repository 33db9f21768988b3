"""Test the usable measurements table against hand-computed rows."""

import math

import pytest

from aquagrade.cli import main
from aquagrade.jobs.review import publish_usable_measurements
from aquagrade.sources.target import Target
from tests.building import TableBuilder, make_date
from tests.comparing import collect_rows


def test_publishes_only_usable_grades_and_overwrites_on_rerun(spark, tmp_path):
    tables = TableBuilder()

    def add_measurement(
        value: float, agency_grade: str | None = None, **fields: object
    ) -> str:
        result_id = tables.sample(
            value=value, **{"grade": "A", "time": make_date(1.5)} | fields
        )
        tables.rows["results"][-1]["agency_dql"] = agency_grade
        return result_id

    for value in (1.0, 1.0, math.nan, math.inf):
        add_measurement(value)
    add_measurement(4.0, "A", status="Final", sub="other", time=make_date(1))
    add_measurement(7.0, char="do", time=make_date(2))
    reviewed_grades = {
        add_measurement(9.0, flags=("ViolatesWQStandard",)): "B",
        add_measurement(500.0): "C",
    }
    for i, (result_id, grade) in enumerate(reviewed_grades.items()):
        review = {
            "result_id": result_id,
            "decided_at": make_date(9),
            "reviewed_dql": grade,
        }
        tables.add("review_returns", return_id=i, **review)
    add_measurement(500.0, "A", flags=("ViolatesWQStandard",))
    add_measurement(500.0, "A", status="Rejected")
    for ineligible_fields in (
        {"kind": "QLQD"},
        {"station": None},
        {"time": None},
        {"char": "EC"},
    ):
        add_measurement(500.0, **ineligible_fields)

    source = tables.write(tmp_path / "source")
    target = tmp_path / "target"
    published_df = publish_usable_measurements(
        spark, source, target, characteristics=("ec", "do")
    )
    assert sorted(tuple(row.values()) for row in collect_rows(published_df)) == [
        (1, make_date(1).date(), 4, "B", 2.5, None),
        (1, make_date(2).date(), 1, "A", None, 7.0),
    ]

    cli_args = [
        f"--source={source}",
        f"--target={target}",
        "--characteristics",
        "do",
        "no.3",
    ]
    main(["publish_usable_measurements", *cli_args])
    (row,) = collect_rows(Target(spark, target).table("usable_measurements", []).read())
    assert list(row.items())[3:] == [
        ("worst_dql", "A"),
        ("v_do", 7.0),
        ("v_no.3", None),
    ]


@pytest.mark.parametrize("characteristics", [(), ("ec", "EC")])
def test_rejects_empty_or_case_colliding_characteristics(spark, characteristics):
    with pytest.raises(ValueError, match="characteristic"):
        publish_usable_measurements(spark, "unread", characteristics=characteristics)
