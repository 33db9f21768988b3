"""Hand-computed grading cases. Each uses a distinct characteristic so one run can grade them all."""

from datetime import timedelta
from types import SimpleNamespace

import pytest

from aquagrade import GradingRules
from aquagrade.plans.grading import GradingRun
from tests.building import TableBuilder, make_date
from tests.comparing import collect_as_map, collect_rows

# Case name -> (QC duplicate grades, routine sample count, expected group grade).
GROUP_CASES = {
    "no duplicates": ((), 5, "QC 0%"),
    "percentage is rounded down": (("A",), 11, "QC 9%"),
    "ten percent is enough": (("A",), 10, "A"),
    "only duplicates": (("B", "B"), 0, "B"),
    "all C": (("C",), 3, "C"),
    "all E": (("E",), 3, "E"),
    "a null grade voids the shares": (("A", None), 3, "E"),
    "a blank grade disagrees": (("A", ""), 3, "Mixed"),
    "two letters": (("A", "B"), 3, "Mixed"),
}

# QC duplicates as "grade@day" -> expected "candidates>grade" for each day in PROPAGATION_DAYS.
PROPAGATION_DAYS = (5, 10, 15, 20, 25, 35)
PROPAGATION_CASES = {
    "A@10 B@20": "A>A A>A B>B B>B B>B B>B",
    "B@10 A@20": "AB>A AB>A AB>A AB>A AB>A AB>A",
    "A@10 A@20 B@30": "A>A A>A Mixed>Mixed Mixed>Mixed AB>A AB>A",
    "A@10 B@20 C@30": "A>A A>A B>B B>B BC>B BC>B",
    "C@10 B@20 A@30": "AC>A AC>A AC>A AC>A ABC>B ABC>B",
    "A@10 C@10": "A>A A>A AC>A AC>A AC>A AC>A",
}

# Grades of a result's groups -> expected preliminary grade.
GRADE_CONFLICT_CASES = {
    ("A", "C"): "A",
    ("B", "E"): "B",
    ("E", "E"): "E",
    ("A", "B", "C"): "B",
    ("A", "C", "C"): "C",
    ("A", "QC 0%"): "A",
    ("E", "QC 0%"): "E",
    ("A", None): None,
}

# (preliminary grade, *flag types) -> expected final grade.
REVIEW_CASES = {
    ("A",): "A",
    ("A", "Highest99%AmbientValues"): "Anom",
    ("B", "Highest95%SubmValues"): "B",
    ("B", "Highest95%SubmValues", "Lowest5%AmbientValues"): "Anom",
    ("A", "ViolatesWQStandard"): "Anom",
    ("C", "ViolatesWQStandard"): "C",
    ("A", "BelowLOQ", "OutOfRange"): "A",
    ("A", "ViolatesWQStandard", "UnmappedType"): "A",
    ("A", "ViolatesWQStandard", None): "A",
    ("QC 0%",): "Anom",
    (None, "ViolatesWQStandard"): None,
}


def add_result_in_groups(
    tables: TableBuilder, char_id: str, grades: tuple, flags: tuple = ()
) -> str:
    """Add a routine result to one group per grade, plus the samples that produce each grade."""
    groups = tuple(f"g{i}" for i in range(len(grades)))
    for group, grade in zip(groups, grades, strict=True):
        if grade != "QC 0%":
            tables.sample(char_id, "QFQMR" if grade else None, grade, groups=(group,))
    return tables.sample(char_id, groups=groups, flags=flags)


def add_timeline(tables: TableBuilder, char_id: str, duplicates: str) -> None:
    for duplicate in duplicates.split():
        grade, day = duplicate.split("@")
        tables.sample(char_id, "QLQD", grade, time=make_date(int(day)))


@pytest.fixture(scope="module")
def cases(spark, tmp_path_factory) -> SimpleNamespace:
    tables, ids = TableBuilder(), {}
    for name, (grades, n_routine, _) in GROUP_CASES.items():
        for grade in grades:
            tables.sample(name, "QFQMR", grade)
        for _ in range(n_routine):
            tables.sample(name)
    for name in PROPAGATION_CASES:
        add_timeline(tables, name, name)
        ids[name] = [
            tables.sample(name, time=make_date(day)) for day in PROPAGATION_DAYS
        ]
    for grades in GRADE_CONFLICT_CASES:
        ids["competition", grades] = add_result_in_groups(
            tables, f"competition {grades}", grades
        )
    for case in REVIEW_CASES:
        ids["review", case] = add_result_in_groups(
            tables, f"review {case}", case[:1], case[1:]
        )

    for char_id, n_duplicates in (("trusted", 6), ("too few", 5)):
        for _ in range(n_duplicates):
            tables.sample(char_id, "QFQMR", "A")
        tables.sample(char_id, "QFQMR", None, sub="other")
        ids[char_id] = tables.sample(char_id)

    add_timeline(tables, "delay", "A@10 A@20 B@30")
    times = (
        make_date(20) + timedelta(seconds=100),
        make_date(20) + timedelta(seconds=101),
        None,
    )
    ids["delay"] = [tables.sample("delay", time=time) for time in times]
    ids["own"] = tables.sample("delay", grade="C", time=make_date(5))

    run = GradingRun(spark, tables.write(tmp_path_factory.mktemp("cases")))
    return SimpleNamespace(
        ids=ids,
        cells=collect_as_map(run.cell_grades, "sub_char", "group_dql"),
        graded={row["result_id"]: row for row in collect_rows(run.graded)},
    )


@pytest.mark.parametrize("name", GROUP_CASES)
def test_group_grade(cases, name):
    assert cases.cells[f"s-{name}"] == GROUP_CASES[name][-1]


def test_fallback_grade_requires_more_than_five_good_duplicates(cases):
    assert (cases.cells["s-trusted"], cases.cells["other-trusted"]) == ("B", "E")
    assert cases.graded[cases.ids["trusted"]]["prelim_dql"] == "B"
    assert cases.graded[cases.ids["too few"]]["prelim_dql"] == "E"


@pytest.mark.parametrize("duplicates", PROPAGATION_CASES)
def test_grade_propagation(cases, duplicates):
    rows = (cases.graded[result_id] for result_id in cases.ids[duplicates])
    actual = " ".join(
        f"{''.join(row['candidates'])}>{row['prelim_dql']}" for row in rows
    )
    assert actual == PROPAGATION_CASES[duplicates]


def test_middle_duplicate_applies_after_delay_and_skips_null_timestamps(cases):
    rows = [cases.graded[result_id] for result_id in cases.ids["delay"]]
    assert [row["candidates"] for row in rows] == [["B"], ["A", "B"], ["Mixed"]]
    assert rows[-1]["final_dql"] == "Anom"


def test_own_grade_takes_precedence_over_propagated_grades(cases):
    row = cases.graded[cases.ids["own"]]
    assert (row["prelim_dql"], row["basis"]) == ("C", "own")


@pytest.mark.parametrize("grades", GRADE_CONFLICT_CASES, ids=str)
def test_resolves_conflicting_group_grades(cases, grades):
    assert (
        cases.graded[cases.ids["competition", grades]]["prelim_dql"]
        == GRADE_CONFLICT_CASES[grades]
    )


@pytest.mark.parametrize("case", REVIEW_CASES, ids=str)
def test_final_grade(cases, case):
    row = cases.graded[cases.ids["review", case]]
    assert (row["prelim_dql"], row["final_dql"]) == (case[0], REVIEW_CASES[case])


def test_applies_custom_rules(spark, tmp_path):
    rules = GradingRules(
        status="Open",
        ungrouped_id="it's none",
        routine_types=("plain",),
        duplicate_types=("twin",),
        min_duplicate_percent=50,
    )
    tables, expected = TableBuilder(), {}
    for char_id, n_routine, grade in (("covered", 2, "B"), ("short", 3, "QC 33%")):
        tables.sample(char_id, "twin", "B", groups=(), status="Open")
        for _ in range(n_routine):
            tables.sample(char_id, "plain", groups=(None,), status="Open")
        tables.sample(char_id, "twin", "E", groups=(), status="Preliminary")
        expected[f"it's none-{char_id}"] = grade
    cell_grades_df = GradingRun(spark, tables.write(tmp_path), rules).cell_grades
    assert collect_as_map(cell_grades_df, "actgrp_char", "group_dql") == expected


@pytest.mark.parametrize(
    "settings",
    [
        {"min_duplicate_percent": 101},
        {"fallback_share_a": 90},
        {"duplicate_types": ("FM",)},
    ],
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        GradingRules(**settings)
