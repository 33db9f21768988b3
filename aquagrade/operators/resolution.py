"""Resolve group grades and spread grades to one grade per result.

A result receives the grade of every cell in its groups, regardless of the cell's submission.
Joining results to cells would be quadratic in a shared group, so each group is first reduced to
*group candidates*, one per distinct grade. These are merged into one row of *cohort candidates*
per cohort, whose size is bounded by the number of grades in use. Each result then joins to a
single such row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aquagrade.operators.members import (
    COHORT_KEYS,
    repartition_unless_skewed,
    join_on_cohort,
    join_on_group_key,
)
from aquagrade.operators.relational import aggregate, with_sql_columns

# The result's own precision grade, or null if it has none.
OWN_GRADE_SQL = "nullif(prec_grade, '')"


def propagate_group_grades(
    results: DataFrame, memberships: DataFrame, cell_grades: DataFrame
) -> DataFrame:
    """Return one row per member and distinct grade of its group, with its multiplicity in `copies`."""
    group_grades = aggregate(
        cell_grades, ["actgrp_char", "group_dql"], n_cells="count(*)"
    )
    cohort_grades = join_on_group_key(memberships, group_grades).selectExpr(
        *COHORT_KEYS, "actgrp_char", "group_dql", "copies * n_cells AS copies"
    )
    return join_on_cohort(results, cohort_grades)


def build_group_candidates(
    cell_grades: DataFrame, periods: DataFrame, scenario_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group key, `basis` and `grade`, with its cell count or spread period."""
    group_keys = ["actgrp_char", *scenario_keys]
    group_grades = aggregate(
        with_sql_columns(cell_grades, basis="'group'", grade="group_dql"),
        [*group_keys, "basis", "grade"],
        n_cells="count(*)",
    )
    spread_grades = with_sql_columns(periods, basis="'spread'").withColumnRenamed(
        "spread_dql", "grade"
    )
    return group_grades.unionByName(spread_grades, allowMissingColumns=True)


def build_cohort_candidates(
    memberships: DataFrame,
    group_candidates: DataFrame,
    scenario_keys: Sequence[str] = (),
) -> DataFrame:
    """Return each cohort's spread `periods`, distinct `group_dqls` and selected `group_choice`.

    Both arrays are sorted from best to worst. Any ungraded cell makes `group_choice` null.
    Otherwise the choice is lenient: a cohort in one group takes the second-worst grade, and a
    cohort in k groups takes the (k-1)-th best, counting repeats. For example, two groups graded
    A and C yield A.
    """
    grouping_keys = [*COHORT_KEYS, "group_count", *scenario_keys]
    merged = aggregate(
        repartition_unless_skewed(
            join_on_group_key(memberships, group_candidates), memberships
        ),
        [*grouping_keys, "basis", "grade"],
        votes="sum(copies * n_cells)",
        applies_until="max(applies_until)",
        applies_after="min(applies_after)",
    )
    collected = aggregate(
        merged,
        grouping_keys,
        offers="sort_array(collect_list(struct(grade, votes, applies_until, applies_after)))",
    )
    split_by_basis = with_sql_columns(
        collected,
        periods="filter(offers, offer -> offer.votes IS NULL)",
        earned="filter(offers, offer -> offer.votes IS NOT NULL)",
    )
    return split_by_basis.selectExpr(
        *COHORT_KEYS,
        *scenario_keys,
        "periods",
        "earned.grade AS group_dqls",
        f"""CASE WHEN earned[0].grade IS NULL THEN NULL
                 WHEN group_count = 1 THEN {_second_worst_sql("earned.grade")}
                 ELSE aggregate(
                     earned,
                     struct(0L AS votes, earned[0].grade AS grade),
                     (seen, offer) -> if(
                         seen.votes >= group_count - 1,
                         seen,
                         struct(seen.votes + offer.votes AS votes, offer.grade AS grade))).grade
            END AS group_choice""",
    )


def find_changed_cohorts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys of cohorts present in both `old` and `new` whose candidates differ."""
    value_struct = (
        f"struct({', '.join(name for name in new.columns if name not in COHORT_KEYS)})"
    )
    old, new = old.selectExpr(*COHORT_KEYS, f"{value_struct} old"), new.selectExpr(
        *COHORT_KEYS, f"{value_struct} new"
    )
    return join_on_cohort(old, new, "inner", where="NOT (old <=> new)").select(
        *COHORT_KEYS
    )


def resolve_preliminary_grades(
    results: DataFrame, cohort_candidates: DataFrame
) -> DataFrame:
    """Add `prelim_dql`, its `basis`, and the `candidates` considered for that basis.

    A result's own grade takes precedence. Next come the spread grades that cover its start_time,
    which override all of its group grades. Of those, a result in one group takes the second worst
    and any other result takes the best.
    """
    with_spread_grades = with_sql_columns(
        join_on_cohort(results, cohort_candidates),
        spread_dqls="""
            filter(periods, period ->
                start_time <= period.applies_until OR start_time > period.applies_after).grade""",
    )

    def select_by_basis(own_expr: str, spread_expr: str, group_expr: str) -> str:
        return f"""
            CASE WHEN {OWN_GRADE_SQL} IS NOT NULL THEN {own_expr}
                 WHEN size(spread_dqls) > 0 THEN {spread_expr}
                 ELSE {group_expr} END"""

    spread_choice = (
        f"if(group_count = 1, {_second_worst_sql('spread_dqls')}, spread_dqls[0])"
    )
    return with_sql_columns(
        with_spread_grades,
        prelim_dql=select_by_basis("prec_grade", spread_choice, "group_choice"),
        basis=select_by_basis("'own'", "'spread'", "'group'"),
        candidates=select_by_basis("array(prec_grade)", "spread_dqls", "group_dqls"),
    ).drop("periods", "spread_dqls", "group_dqls", "group_choice")


def find_grade_conflicts(preliminary: DataFrame) -> DataFrame:
    """Return results with multiple candidate grades, along with the best and worst candidate.

    `lenient` is true if the selected grade is better than the worst candidate.
    """
    return preliminary.filter("size(candidates) > 1").selectExpr(
        "result_id",
        "group_count",
        "basis",
        "bigint(size(candidates)) AS n_candidates",
        "array_min(candidates) AS best_dql",
        "array_max(candidates) AS worst_dql",
        "prelim_dql",
        "(prelim_dql < array_max(candidates)) IS TRUE AS lenient",
    )


def _second_worst_sql(grades: str) -> str:
    """Return SQL for the second-to-last element of a sorted array, or its only element."""
    return f"get({grades}, greatest(size({grades}) - 2, 0))"
