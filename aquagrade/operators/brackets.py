"""Stricter grading, using the duplicates before and after a sample and its worst group grade."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aquagrade.functions.grades import is_duplicate
from aquagrade.operators.members import COHORT_KEYS, join_on_cohort
from aquagrade.operators.ordered import asof_join_bidirectional
from aquagrade.operators.quality_control import CELL_KEYS
from aquagrade.operators.relational import aggregate, with_sql_columns, null_safe_join
from aquagrade.operators.resolution import OWN_GRADE_SQL
from aquagrade.rules import LETTER_GRADES, MIXED, GradingRules


def find_bracketing_duplicates(
    results: DataFrame, mixed_memberships: DataFrame, rules: GradingRules
) -> DataFrame:
    """Find the nearest graded duplicates before and after each result that has no grade of its own.

    The output has one row per mixed group and result.
    """
    members = join_on_cohort(results, mixed_memberships, "inner")
    graded_duplicates = members.filter(
        is_duplicate(rules) & col("prec_grade").isin(*LETTER_GRADES)
    ).filter("start_time IS NOT NULL")
    asof_keys = ["actgrp_char", "start_time"]
    bracketed = asof_join_bidirectional(
        members.filter(f"{OWN_GRADE_SQL} IS NULL").select(*asof_keys, "result_id"),
        aggregate(
            graded_duplicates,
            asof_keys,
            mark="struct(start_time, max(prec_grade) AS grade)",
        ),
        ["actgrp_char"],
        time="start_time",
        probe_id="result_id",
    )
    return bracketed.selectExpr(
        "actgrp_char",
        "result_id",
        "before.start_time AS before_time",
        "before.grade AS before_dql",
        "after.start_time AS after_time",
        "after.grade AS after_dql",
        "greatest(before.grade, after.grade) AS bracket_dql",
    )


def get_worst_cell_grades(
    results: DataFrame,
    memberships: DataFrame,
    cell_grades: DataFrame,
    brackets: DataFrame,
) -> DataFrame:
    """Return the worst grade among the cells of each result that has no grade of its own.

    Grade E is used only if no other grade is available.
    """
    graded_memberships = null_safe_join(
        memberships.select(*COHORT_KEYS, *CELL_KEYS),
        cell_grades.filter("group_dql IS NOT NULL"),
        CELL_KEYS,
        "inner",
    )
    members = join_on_cohort(
        results.filter(f"{OWN_GRADE_SQL} IS NULL"), graded_memberships, "inner"
    )
    is_mixed = col("group_dql") == MIXED
    bracketed = null_safe_join(
        members.filter(is_mixed), brackets, ["actgrp_char", "result_id"]
    )
    candidate_grades = bracketed.selectExpr(
        "result_id", "coalesce(bracket_dql, group_dql) AS offer"
    ).union(members.filter(~is_mixed).select("result_id", "group_dql"))
    return aggregate(
        candidate_grades,
        ["result_id"],
        worst_offer="coalesce(max(nullif(offer, 'E')), 'E')",
    )
