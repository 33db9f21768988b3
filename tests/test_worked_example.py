"""End-to-end tests of listings and reports against hand-computed rows for a small monitoring season."""

from functools import partial

import pytest

from aquagrade.cli import JOBS
from aquagrade.session import run_in_parallel
from aquagrade.sources.target import Target
from tests.building import TableBuilder, make_date
from tests.comparing import assert_same_rows, read_published_csv, collect_rows

ALL_NULLS = (None,) * 4
ALL_ZEROS = (0.0,) * 4
ALL_A = (1.0, 0.0, 0.0, 0.0)
ALL_B = (0.0, 1.0, 0.0, 0.0)
MIXTURE = (0.5, 0.25, 0.25, 0.0)


def make_season_tables() -> TableBuilder:
    tables = TableBuilder()
    # QC duplicates with conflicting grades and IDs out of time order, plus four routine samples.
    add_mixed_sample = partial(tables.sample, "ec", groups=("mix",), sub="s1")
    for name, grade, day in (
        ("d1", "A", 10),
        ("d2", "C", 30),
        ("d3", "B", 20),
        ("d4", "A", 20),
    ):
        add_mixed_sample("QLQD", grade, time=make_date(day), name=name)
    add_mixed_sample(time=make_date(5), name="m5")
    add_mixed_sample(time=make_date(15), name="m15", flags=("Highest99%AmbientValues",))
    add_mixed_sample(time=make_date(25), name="m25", value=900.0)
    add_mixed_sample(time=None, name="undated")
    # QC samples with matching grades, one of which has a repeated group membership row.
    tables.sample("do", "QFQMR", "B", groups=("good", "good"), sub="s1", name="twice")
    tables.sample("do", groups=("good",), sub="s1", name="plain", value=0.00000025)
    tables.sample("do", "BLANK", "B", groups=("good",), sub="s1", name="blank")
    # Ungrouped samples from two submissions, which share the default group.
    tables.sample("ph", groups=(), sub="s1", name="borrower")
    tables.sample("ph", "QLQD", "A", groups=(), sub="s2", name="lender")
    # A null activity type and a null precision grade, which propagate to the group's aggregates.
    tables.sample("tb", None, groups=("void",), sub="s3", name="untyped")
    tables.sample("tb", "QLQD", None, groups=("void",), sub="s3", name="ungraded")
    # Low QC coverage: one group with one duplicate for six routine rows, and one with no duplicates.
    tables.sample("ec", "QLQD", "A", groups=("thin",), sub="s2", name="scarce")
    tables.sample("ec", groups=("thin",) * 6, sub="s2", name="sixfold")
    tables.sample("ec", groups=("bare",), sub="s1", time=make_date(9), name="unchecked")

    tables.add("char_limits", char_id="ec", standard_high=500.0)
    for return_id, (result_id, grade) in enumerate((("m15", "c "), ("plain", "B"))):
        decision = {
            "result_id": result_id,
            "reviewed_dql": grade,
            "decided_at": make_date(50),
        }
        tables.add("review_returns", return_id=return_id, **decision)
    changes = (
        ("U", 41, 1.0),
        ("U", 43, 2.0),
        ("D", 42, None),
        ("X", 44, 3.0),
        ("U", 43, 4.0),
    )
    for change_id, (operation, day, value) in enumerate(changes):
        change = {
            "change_op": operation,
            "changed_at": make_date(day),
            "result_value": value,
        }
        change |= {"result_id": "m5", "rslt_status": "Preliminary"}
        tables.add("result_changes", change_id=change_id, **change)
    return tables


# Maps each job name to the columns to compare and the full set of expected rows.
EXPECTED = {
    "qc_samples": (
        "result_id actgrp_char sub_char activity_type prec_grade is_duplicate",
        [
            ("d1", "mix-ec", "s1-ec", "QLQD", "A", True),
            ("d2", "mix-ec", "s1-ec", "QLQD", "C", True),
            ("d3", "mix-ec", "s1-ec", "QLQD", "B", True),
            ("d4", "mix-ec", "s1-ec", "QLQD", "A", True),
            *[("twice", "good-do", "s1-do", "QFQMR", "B", True)] * 2,
            ("blank", "good-do", "s1-do", "BLANK", "B", False),
            ("lender", "XXXX-ph", "s2-ph", "QLQD", "A", True),
            ("ungraded", "void-tb", "s3-tb", "QLQD", None, True),
            ("scarce", "thin-ec", "s2-ec", "QLQD", "A", True),
        ],
    ),
    "group_qc_profile": (
        "*",
        [
            ("mix-ec", 4, 2, 1, 1, 0, *MIXTURE),
            ("good-do", 3, 0, 3, 0, 0, *ALL_B),
            ("XXXX-ph", 1, 1, 0, 0, 0, *ALL_A),
            ("void-tb", 1, *ALL_NULLS, *ALL_NULLS),
            ("thin-ec", 1, 1, 0, 0, 0, *ALL_A),
        ],
    ),
    "submission_qc_profile": (
        "*",
        [
            ("s1-ec", 4, 4, *MIXTURE),
            ("s1-do", 2, 3, *ALL_B),
            ("s1-ph", 0, 0, *ALL_NULLS),
            ("s2-ph", 1, 1, *ALL_A),
            ("s2-ec", 1, 1, *ALL_A),
            ("s3-tb", None, 1, *ALL_NULLS),
        ],
    ),
    "qc_summary": (
        "*",
        [
            ("mix-ec", "s1-ec", 4, 4, 4, *MIXTURE, 4, 4, *MIXTURE),
            ("bare-ec", "s1-ec", 0, 1, 0, *ALL_ZEROS, 4, 4, *MIXTURE),
            ("good-do", "s1-do", 2, 2, 3, *ALL_B, 2, 3, *ALL_B),
            ("XXXX-ph", "s1-ph", 0, 1, 1, *ALL_A, 0, 0, *ALL_ZEROS),
            ("XXXX-ph", "s2-ph", 1, 0, 1, *ALL_A, 1, 1, *ALL_A),
            ("void-tb", "s3-tb", 0, 0, 1, *ALL_ZEROS, 0, 1, *ALL_ZEROS),
            ("thin-ec", "s2-ec", 1, 6, 1, *ALL_A, 1, 1, *ALL_A),
        ],
    ),
    "mixed_cells": (
        "*",
        [("mix-ec", "s1-ec", 8, 4, "A", "C", make_date(5), make_date(30))],
    ),
    "pushed_group_grades": (
        "*",
        [
            *(
                (name, "mix-ec", "Mixed", 1)
                for name in "d1 d2 d3 d4 m5 m15 m25 undated".split()
            ),
            ("twice", "good-do", "B", 2),
            ("plain", "good-do", "B", 1),
            ("blank", "good-do", "B", 1),
            ("borrower", "XXXX-ph", "A", 1),
            ("borrower", "XXXX-ph", "QC 0%", 1),
            ("lender", "XXXX-ph", "A", 1),
            ("lender", "XXXX-ph", "QC 0%", 1),
            ("untyped", "void-tb", None, 1),
            ("ungraded", "void-tb", None, 1),
            ("scarce", "thin-ec", "A", 1),
            ("sixfold", "thin-ec", "A", 6),
            ("unchecked", "bare-ec", "QC 0%", 1),
        ],
    ),
    "mixed_group_results": (
        "result_id is_duplicate copies",
        [
            *((name, True, 1) for name in ("d1", "d2", "d3", "d4")),
            *((name, False, 1) for name in ("m5", "m15", "m25", "undated")),
        ],
    ),
    "duplicate_timeline": (
        "*",
        [
            ("mix-ec", 1, "d1", make_date(10), "A", make_date(30), False, "A"),
            ("mix-ec", 2, "d2", make_date(30), "C", make_date(30), True, "C"),
            ("mix-ec", 3, "d3", make_date(20), "B", make_date(30), False, "B"),
            ("mix-ec", 4, "d4", make_date(20), "A", make_date(30), False, "B"),
        ],
    ),
    "inspect_group_timeline": (
        "position_no result_id applicable_after",
        [
            (1, "d1", None),
            (2, "d2", make_date(10)),
            (3, "d3", make_date(20)),
            (4, "d4", None),
        ],
    ),
    "inspect_results": (
        "row_no result_id start_time candidate_dql",
        [
            (1, "m5", make_date(5), "A"),
            (2, "m15", make_date(15), "A"),
            (3, "m15", make_date(15), "C"),
            (4, "m25", make_date(25), "B"),
            (5, "m25", make_date(25), "C"),
            (6, "undated", None, "Mixed"),
        ],
    ),
    "final_grades_by_membership": (
        "result_id group_id final_dql",
        [
            *((name, "mix", "A") for name in ("d1", "d4", "m5")),
            *((name, "mix", "B") for name in ("d3", "m25")),
            ("d2", "mix", "C"),
            *((name, "mix", "Anom") for name in ("m15", "undated")),
            *((name, "good", "B") for name in ("twice", "twice", "plain", "blank")),
            *((name, "XXXX", "A") for name in ("borrower", "lender")),
            *((name, "void", None) for name in ("untyped", "ungraded")),
            *((name, "thin", "A") for name in ("scarce", *["sixfold"] * 6)),
            ("unchecked", "bare", "Anom"),
        ],
    ),
    "group_review_summary": (
        "*",
        [
            ("mix", "s1", 3, 2, 1, 0, 2, 8, False),
            ("good", "s1", 0, 4, 0, 0, 0, 4, True),
            ("XXXX", "s1", 2, 0, 0, 0, 0, 2, True),
            ("void", "s3", *ALL_NULLS, None, None, False),
            ("thin", "s2", 7, 0, 0, 0, 0, 7, True),
            ("bare", "s1", 0, 0, 0, 0, 1, 1, False),
        ],
    ),
    "clean_group_results": (
        "group_id result_id sub_id final_dql",
        [
            *(
                ("good", name, "s1", "B")
                for name in ("twice", "twice", "plain", "blank")
            ),
            ("XXXX", "borrower", "s1", "A"),
            ("XXXX", "lender", "s2", "A"),
            *(("thin", name, "s2", "A") for name in ("scarce", *["sixfold"] * 6)),
        ],
    ),
    "submission_review_rate": (
        "*",
        [
            ("s1", 4, 6, 1, 0, 3, 14, 300 / 14),
            ("s2", 8, 0, 0, 0, 0, 8, 0.0),
            ("s3", *ALL_NULLS, None, None, None),
        ],
    ),
    "chronological_regrade": ("*", [("m15", "A", "Anom", "B", "Anom")]),
    "bracketing_duplicate_grades": (
        "*",
        [
            ("mix-ec", "m5", None, None, make_date(10), "A", "A"),
            ("mix-ec", "m15", make_date(10), "A", make_date(20), "B", "B"),
            ("mix-ec", "m25", make_date(20), "B", make_date(30), "C", "C"),
            ("mix-ec", "undated", *ALL_NULLS, None),
        ],
    ),
    "cautious_grades": (
        "*",
        [
            *(
                (name, "A", "A", False)
                for name in "d1 d4 m5 lender scarce sixfold".split()
            ),
            *((name, "B", "B", False) for name in ("d3", "twice", "plain", "blank")),
            ("d2", "C", "C", False),
            ("m15", "A", "B", True),
            ("m25", "B", "C", True),
            ("undated", "Mixed", "Mixed", False),
            ("borrower", "A", "QC 0%", True),
            ("unchecked", "QC 0%", "QC 0%", False),
            *((name, None, None, False) for name in ("untyped", "ungraded")),
        ],
    ),
    "coverage_threshold_sweep": (
        "*",
        [
            *((p, *row) for p in (5, 10, 15) for row in (("A", 7, 0), ("Anom", 3, 0))),
            *((p, *row) for p in (20, 25) for row in (("A", 6, 0), ("Anom", 4, 1))),
            *((p, *row) for p in range(5, 30, 5) for row in (("B", 5, 0), ("C", 1, 0))),
            *((p, None, 2, 0) for p in range(5, 30, 5)),
        ],
    ),
    "review_queue": (
        "*",
        [
            ("unchecked", "s1", 1, make_date(9), "QC 0%", "low_coverage"),
            ("undated", "s1", 2, None, "Mixed", "unresolved_mixed"),
        ],
    ),
    "review_reason_outcomes": (
        "*",
        [
            ("none", 15, 1, 1, 0, 0.0),
            ("ambient_99", 1, 1, 0, 1, 1.0),
            ("low_coverage", 1, 0, 0, 0, None),
            ("unresolved_mixed", 1, 0, 0, 0, None),
        ],
    ),
    "result_history": (
        "version_no valid_from valid_to deleted result_value rslt_status",
        [
            (1, None, make_date(42), False, 1.0, "Preliminary"),
            (2, make_date(42), make_date(43), True, None, None),
            (3, make_date(43), make_date(43), False, 2.0, "Preliminary"),
            (4, make_date(43), None, False, 4.0, "Preliminary"),
        ],
    ),
    "export_check_tables": (
        "*",
        [
            ("pushed_group_grades", 20),
            ("duplicate_timeline", 4),
            ("duplicate_applicability", 4),
            ("spread_grades", 12),
            ("candidate_grades", 21),
            ("preliminary_grades", 18),
            ("collapsed_grades", 18),
            ("submission_review_rate", 3),
            ("clean_group_results", 13),
        ],
    ),
}
WRITE_JOBS = (
    "clean_group_results",
    "submission_review_rate",
    "screen_and_grade",
    "export_check_tables",
    "result_history",
)


@pytest.fixture(scope="module")
def target(tmp_path_factory):
    return tmp_path_factory.mktemp("worked")


@pytest.fixture(scope="module")
def returned(spark, target) -> dict:
    """Return each job's result. Jobs that write first run on stale input with the same target."""
    source, stale_input = make_season_tables().write(target / "season"), TableBuilder()
    stale_id = stale_input.sample("ec", "QLQD", "A", name="stale", value=-1.0)
    stale_input.add("char_limits", char_id="ec", range_low=0.0)
    stale_input.add(
        "result_changes",
        change_id=1,
        change_op="D",
        changed_at=make_date(1),
        result_id=stale_id,
    )
    stale_input = stale_input.write(target / "earlier")

    def run_job(job: str):
        if job in WRITE_JOBS:
            JOBS[job](spark, stale_input, target / job)
            return JOBS[job](spark, source, target / job)
        options = {"id_pattern": "5$|dated|plain"} if job == "inspect_results" else {}
        return JOBS[job](spark, source, **options)

    jobs = list({*EXPECTED, *WRITE_JOBS})
    return dict(
        zip(
            jobs,
            run_in_parallel(spark, *(partial(run_job, job) for job in jobs)),
            strict=True,
        )
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(returned, job):
    columns, rows = EXPECTED[job]
    actual_df = returned[job].select(*columns.split())
    assert_same_rows(
        collect_rows(actual_df),
        [dict(zip(actual_df.columns, row, strict=True)) for row in rows],
    )


def test_rerun_overwrites_report_files(spark, returned, target):
    rates = read_published_csv(
        spark, target / "submission_review_rate/submission_review_rate"
    )
    assert sorted(",".join(record.values()) for record in rates) == [
        "s1,4,6,1,0,3,14,21.428571428571427",
        "s2,8,0,0,0,0,8,0",
        "s3,NA,NA,NA,NA,NA,NA,NA",
    ]
    for job in ("clean_group_results", "export_check_tables"):
        clean_records = read_published_csv(spark, target / job / "clean_group_results")
        assert len(clean_records) == 13
        expected_line = "good,plain,a000009,do,s1,2020-06-01 00:00:00,0.00000025,NA,B"
        assert expected_line in [",".join(record.values()) for record in clean_records]
    history_table = Target(spark, target / "result_history").table(
        "result_history", ["result_id"]
    )
    assert [row["result_id"] for row in collect_rows(history_table.read())] == [
        "m5"
    ] * 4


def test_recomputed_flags_replace_stored_flags_in_output(spark, returned, target):
    regraded_df = returned["screen_and_grade"].filter(
        "NOT (final_dql <=> fresh_final_dql)"
    )
    assert sorted(tuple(row.values()) for row in collect_rows(regraded_df)) == [
        ("m15", "A", "Anom", "A", 0),
        ("m25", "B", "B", "Anom", 1),
    ]
    flags_df = (
        Target(spark, target / "screen_and_grade")
        .table("fresh_flags", ["result_id"])
        .read()
    )
    assert collect_rows(flags_df) == [
        {"result_id": "m25", "anomaly_type": "ViolatesWQStandard"}
    ]
    review_records = read_published_csv(spark, target / "screen_and_grade/review")
    assert len(review_records) == 18
    flagged_ids = {
        record["result_id"]
        for record in review_records
        if record["final_dql"] == "Anom"
    }
    assert flagged_ids == {"m25", "undated", "unchecked"}
