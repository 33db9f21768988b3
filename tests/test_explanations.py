"""Tests that explanations cite the groups, QC duplicates and submissions that determined a grade."""

from aquagrade.jobs.diagnostics import explain_grades
from tests.building import TableBuilder, make_date
from tests.comparing import collect_as_map


def test_explanation_text_for_propagated_and_cross_submission_grades(spark, tmp_path):
    tables = TableBuilder()
    tables.sample("ec", "QLQD", "A", time=make_date(10))
    duplicate_id = tables.sample("ec", "QLQD", "B", time=make_date(20))
    propagated_id = tables.sample(
        "ec", time=make_date(15), flags=("ViolatesWQStandard",)
    )
    tables.sample("do", "QLQD", "A", sub="t")
    cross_submission_id = tables.sample("do", flags=("ViolatesWQStandard", "Other"))
    explanations = collect_as_map(
        explain_grades(spark, tables.write(tmp_path)), "result_id", "explanation"
    )
    assert explanations[propagated_id] == (
        "The preliminary grade is B: the quality control of group g disagrees, and duplicate "
        f"{duplicate_id} spreads its grade to this sampling time. "
        "It needs review because it is flagged as violating a water standard."
    )
    assert explanations[cross_submission_id] == (
        "The preliminary grade is A: in group g, another submission, t, has duplicates and "
        "other samples in the ratio 1:0, and all quality control of the group is graded A. "
        "The grades A, QC 0% competed across 1 membership. "
        "Its flags are ignored because 1 of 2 cannot be classified."
    )
