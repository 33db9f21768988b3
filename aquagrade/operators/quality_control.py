"""Compute group grades from results that have been assigned to cohorts.

A *cell* is one submission's part of a group, for one characteristic. Results are pre-aggregated
once per cohort and every profile sums those counts, so a hot group is never shuffled in full.
Nulls propagate: a single null grade nullifies the shares it would contribute to, and a single
null activity type nullifies the duplicate counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from aquagrade.functions.grades import coverage_label, is_duplicate, is_routine
from aquagrade.operators.members import COHORT_KEYS, aggregate_by_group_set
from aquagrade.operators.relational import aggregate, with_sql_columns, null_safe_join
from aquagrade.rules import LETTER_GRADES, MIXED, GradingRules

CELL_KEYS = ("actgrp_char", "sub_char")

_GRADE_SUFFIXES = [grade.lower() for grade in LETTER_GRADES]

# Maps each count column used in grading to the predicate for the results it counts.
_COUNT_CONDITIONS = {
    "n_untyped": "is_duplicate IS NULL",
    "n_duplicates": "is_duplicate",
    "n_others": "NOT is_duplicate",
    "n_qc": "is_qc",
    "n_qc_ungraded": "is_qc AND prec_grade IS NULL",
    **{
        f"n_qc_{grade.lower()}": f"is_qc AND prec_grade = '{grade}'"
        for grade in LETTER_GRADES
    },
}


def add_qc_indicators(results: DataFrame, rules: GradingRules) -> DataFrame:
    """Add `is_qc` and `is_duplicate`, which are both null if the activity type is null."""
    return results.withColumns(
        {"is_qc": ~is_routine(rules), "is_duplicate": is_duplicate(rules)}
    )


def aggregate_cohort_counts(results: DataFrame, rules: GradingRules) -> DataFrame:
    """Compute `n_results` and the counts used in grading for each cohort."""
    return aggregate_by_group_set(
        add_qc_indicators(results, rules),
        [*COHORT_KEYS, "group_count"],
        n_results="count(*)",
        **{
            name: f"count_if({condition})"
            for name, condition in _COUNT_CONDITIONS.items()
        },
    )


def _sum_counts(memberships: DataFrame, *keys: str) -> DataFrame:
    return aggregate(
        memberships,
        keys,
        **{name: f"sum(copies * {name})" for name in _COUNT_CONDITIONS},
    )


def aggregate_cell_counts(memberships: DataFrame) -> DataFrame:
    """Sum the cohort counts per cell. The output can be used in place of `memberships`."""
    return with_sql_columns(_sum_counts(memberships, *CELL_KEYS), copies="1L")


def _null_if_untyped(count: str) -> str:
    return f"if(n_untyped = 0, {count}, NULL)"


def _null_if_ungraded(count: str) -> str:
    return f"if(n_qc_ungraded = 0, {count}, NULL)"


def _grade_share_exprs(prefix: str) -> list[str]:
    return [
        f"try_divide({_null_if_ungraded(f'n_qc_{x}')}, n_qc) AS {prefix}{x}"
        for x in _GRADE_SUFFIXES
    ]


def build_group_profile(memberships: DataFrame) -> DataFrame:
    """Compute the count and share of each letter grade for each group key that has QC results."""
    return _sum_counts(memberships.filter("n_qc > 0"), "actgrp_char").selectExpr(
        "actgrp_char",
        "n_qc AS qc_count",
        *(f"{_null_if_ungraded(f'n_qc_{x}')} AS n_{x}" for x in _GRADE_SUFFIXES),
        *_grade_share_exprs("share_"),
    )


def build_submission_profile(memberships: DataFrame) -> DataFrame:
    """Compute the duplicate count and QC grade shares for each submission key."""
    return _sum_counts(memberships, "sub_char").selectExpr(
        "sub_char",
        f"{_null_if_untyped('n_duplicates')} AS sub_duplicates",
        "n_qc AS sub_qc_count",
        *_grade_share_exprs("sub_share_"),
    )


def compute_cell_coverage(memberships: DataFrame) -> DataFrame:
    """Count the duplicates and non-duplicates in each cell."""
    return _sum_counts(memberships, *CELL_KEYS).selectExpr(
        *CELL_KEYS,
        f"{_null_if_untyped('n_duplicates')} AS duplicates",
        f"{_null_if_untyped('n_others')} AS non_duplicates",
    )


def add_coverage_shortfall(coverage: DataFrame, rules: GradingRules) -> DataFrame:
    """Label cells that have too few duplicates, and add how many more each one needs."""
    min_percent = rules.min_duplicate_percent
    required_duplicates = f"({min_percent} * non_duplicates + 99) DIV 100"
    return with_sql_columns(
        coverage.withColumn("coverage_label", coverage_label(min_percent)),
        shortfall=f"greatest({required_duplicates}, duplicates) - duplicates",
    )


def build_cell_metrics(
    memberships: DataFrame, submission_profile: DataFrame | None = None
) -> DataFrame:
    """Join each cell's coverage to its group and submission profiles, filling null metrics with 0.

    `memberships` must contain complete groups. If it covers only some of the groups, pass the
    output of `build_submission_profile` for the full dataset as `submission_profile`.
    """
    if submission_profile is None:
        submission_profile = build_submission_profile(memberships)
    group_profile = build_group_profile(memberships).drop(
        *(f"n_{x}" for x in _GRADE_SUFFIXES)
    )
    with_groups = null_safe_join(
        compute_cell_coverage(memberships),
        group_profile,
        ["actgrp_char"],
        dealt_by="{actgrp_char}",
    )
    return null_safe_join(
        with_groups, submission_profile, ["sub_char"], dealt_by="{sub_char}"
    ).fillna(0)


def grade_cells(
    cell_metrics: DataFrame, rules: GradingRules, percent_column: str | None = None
) -> DataFrame:
    """Grade each row of `build_cell_metrics`, returning coverage, `group_dql` and `by_fallback`.

    A cell with too few duplicates gets its coverage label. Any other cell gets the grade shared by
    all of its group's QC results, or Mixed if they disagree. If the group has no A, B or C grades,
    the fallback rule uses the submission profile to choose between B and E. A cell with unknown
    coverage stays ungraded.
    `percent_column` names a column to use in place of the rules' minimum duplicate percentage.
    """
    is_coverage_known = "duplicates + non_duplicates > 0"
    needs_fallback = "share_a + share_b + share_c = 0"
    qc_grade = expr(f"""
        CASE WHEN NOT ({is_coverage_known}) THEN NULL
             WHEN share_a = 1 THEN 'A'
             WHEN share_b = 1 THEN 'B'
             WHEN share_c = 1 THEN 'C'
             WHEN NOT ({needs_fallback}) THEN '{MIXED}'
             WHEN sub_duplicates > {rules.fallback_duplicates}
                  AND sub_share_a >= {rules.fallback_share_a}D
                  AND sub_share_a + sub_share_b = 1 THEN 'B'
             ELSE 'E' END""")
    low_coverage_label = coverage_label(percent_column or rules.min_duplicate_percent)
    return cell_metrics.withColumn(
        "group_dql", coalesce(low_coverage_label, qc_grade)
    ).selectExpr(
        *CELL_KEYS,
        *([percent_column] if percent_column else []),
        f"if({is_coverage_known}, duplicates, NULL) AS duplicates",
        f"if({is_coverage_known}, non_duplicates, NULL) AS non_duplicates",
        "group_dql",
        f"({needs_fallback} AND group_dql IN ('B', 'E')) IS TRUE AS by_fallback",
    )


def filter_mixed_cells(cell_grades: DataFrame) -> DataFrame:
    """Keep the cells whose group has conflicting QC grades."""
    return cell_grades.filter(f"group_dql = '{MIXED}'")
