"""Summaries of graded results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from aquagrade.functions.grades import is_duplicate
from aquagrade.functions.measurements import is_outside
from aquagrade.operators.members import COHORT_KEYS, aggregate_by_group_set
from aquagrade.operators.ordered import (
    compute_order_statistics,
    scan_groups,
    sum_preceding,
    group_aggregate,
)
from aquagrade.operators.quality_control import CELL_KEYS, filter_mixed_cells
from aquagrade.operators.relational import aggregate, with_sql_columns, null_safe_join
from aquagrade.rules import LETTER_GRADES, NEEDS_REVIEW, GradingRules
from aquagrade.sources.scratch import materialize

_GRADE_COUNT_COLUMNS = {
    f"n_{grade.lower()}": grade for grade in (*LETTER_GRADES, NEEDS_REVIEW)
}


def grade_totals(graded: DataFrame) -> DataFrame:
    """Count the results for each final grade."""
    return aggregate(graded, ["final_dql"], n_results="count(*)")


def reconcile_counts(pending: DataFrame, grade_counts: DataFrame) -> DataFrame:
    """Return one row comparing the pending result count with the `grade_totals` totals."""
    combined = pending.selectExpr("1 AS pending").unionByName(
        grade_counts, allowMissingColumns=True
    )
    return aggregate(
        combined,
        [],
        to_grade="count(pending)",
        graded="coalesce(sum(n_results), 0)",
        pct_successful="try_divide(100 * count(pending), sum(n_results))",
        without_grade="coalesce(sum(if(final_dql != '', 0, n_results)), 0)",
    )


def _grade_count_exprs(weight: str) -> dict[str, str]:
    return {
        name: f"sum(if(final_dql = '{grade}', {weight}, 0))"
        for name, grade in _GRADE_COUNT_COLUMNS.items()
    }


def _nullify_counts_if_ungraded(counts: DataFrame) -> DataFrame:
    """Add `n_total`, and set all counts to null where any result has no final grade."""
    count_exprs = {name: name for name in _GRADE_COUNT_COLUMNS} | {
        "n_total": " + ".join(_GRADE_COUNT_COLUMNS)
    }
    nullified_exprs = {
        name: f"if(has_ungraded, NULL, {sql})" for name, sql in count_exprs.items()
    }
    return with_sql_columns(counts, **nullified_exprs).drop("has_ungraded")


def summarize_submissions(graded: DataFrame) -> DataFrame:
    """Count each submission's final grades, once per membership, and the percentage to review."""
    counts = aggregate(
        graded,
        ["sub_id"],
        **_grade_count_exprs("group_count"),
        has_ungraded="any(final_dql IS NULL)",
    )
    return with_sql_columns(
        _nullify_counts_if_ungraded(counts),
        pct_anom="try_divide(100 * n_anom, n_total)",
    )


def count_by_group_set(graded: DataFrame) -> DataFrame:
    """Count final grades per group set and submission, as partial counts for `summarize_groups`."""
    return aggregate_by_group_set(
        graded,
        ["sub_id"],
        **_grade_count_exprs("1"),
        has_ungraded="any(final_dql IS NULL)",
    )


def summarize_groups(group_set_counts: DataFrame) -> DataFrame:
    """Return each group's final grade counts, `is_clean` flag and first activity's submission.

    `group_set_counts` is the output of `count_by_group_set` joined to its groups.
    """
    counts = aggregate(
        group_set_counts,
        ["group_id"],
        sub_id="min_by(sub_id, activity_id)",
        **{name: f"sum(copies * {name})" for name in _GRADE_COUNT_COLUMNS},
        has_ungraded="any(has_ungraded)",
    )
    return with_sql_columns(
        _nullify_counts_if_ungraded(counts), is_clean="n_anom <=> 0"
    )


def summarize_mixed_cells(
    results: DataFrame,
    memberships: DataFrame,
    cell_grades: DataFrame,
    rules: GradingRules,
) -> DataFrame:
    """Return each mixed cell's row count, range of duplicate grades and time range."""
    cohort_stats = aggregate(
        results.withColumn("checked", when(is_duplicate(rules), col("prec_grade"))),
        COHORT_KEYS,
        best="min(checked)",
        worst="max(checked)",
        earliest="min(start_time)",
        latest="max(start_time)",
    )
    mixed_memberships = null_safe_join(
        memberships, filter_mixed_cells(cell_grades), CELL_KEYS, "left_semi"
    )
    return aggregate(
        null_safe_join(mixed_memberships, cohort_stats, COHORT_KEYS),
        CELL_KEYS,
        n_rows="sum(copies * n_results)",
        duplicates="sum(copies * n_duplicates)",
        best_grade="min(best)",
        worst_grade="max(worst)",
        first_time="min(earliest)",
        last_time="max(latest)",
    )


def roll_up_grades(graded: DataFrame) -> DataFrame:
    """Cube final grade counts by characteristic and sampling year; `grain` labels each level."""
    keys = ["char_id", "sample_year"]
    with_year = with_sql_columns(graded, sample_year="year(start_time)")
    agg_exprs = {
        "grain": "array('char_year', 'char', 'year', 'all')[int(grouping_id())]",
        "n_results": "sum(n)",
        **_grade_count_exprs("n"),
    }
    cube = aggregate(with_year, [*keys, "final_dql"], n="count(*)").cube(*keys)
    return cube.agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    ).selectExpr(
        "grain",
        *keys,
        "n_results",
        *_GRADE_COUNT_COLUMNS,
        f"n_results - ({' + '.join(_GRADE_COUNT_COLUMNS)}) AS n_other",
        "(n_a + n_b) / n_results AS usable_share",
    )


def compute_grade_agreement(preliminary: DataFrame) -> DataFrame:
    """Compare submitted and computed letter grades per submission, including Cohen's kappa."""
    comparable = preliminary.filter(
        col("qc_orig_dql").isin(*LETTER_GRADES) & col("prelim_dql").isin(*LETTER_GRADES)
    )
    # Scale observed and chance agreement by n squared to keep them integral, so a zero kappa is exact.
    chance_agreement = " + ".join(
        f"CAST(count_if(qc_orig_dql = '{grade}') AS DECIMAL(17)) * count_if(prelim_dql = '{grade}')"
        for grade in LETTER_GRADES
    )
    counts = aggregate(
        comparable,
        ["sub_id"],
        n_compared="count(*)",
        n_equal="count_if(qc_orig_dql = prelim_dql)",
        n_claimed_better="count_if(qc_orig_dql < prelim_dql)",
        n_claimed_worse="count_if(qc_orig_dql > prelim_dql)",
        by_chance=chance_agreement,
    )
    n = "CAST(n_compared AS DECIMAL(17))"
    kappa = f"try_divide(double({n} * n_equal - by_chance), double({n} * n_compared - by_chance))"
    return with_sql_columns(counts, kappa=kappa).drop("by_chance")


def summarize_station_years(measurements: DataFrame) -> DataFrame:
    """Compute the range, exact median and exceedances per station, characteristic and year."""
    keys = ["station_id", "char_id", "sample_year"]
    values = materialize(
        with_sql_columns(measurements, sample_year="year(start_time)").select(
            *keys, "result_value", is_outside("standard").alias("exceeds")
        )
    )
    stats = aggregate(
        values,
        keys,
        min_value="min(result_value)",
        max_value="max(result_value)",
        exceedances="count_if(exceeds)",
    )
    median_bounds = compute_order_statistics(
        values,
        keys,
        "result_value",
        lower="(population + 1) DIV 2",
        upper="population DIV 2 + 1",
    )
    return stats.join(median_bounds, keys).selectExpr(
        *keys,
        "population AS n_results",
        "min_value",
        "if(lower = upper, lower, lower / 2 + upper / 2) AS median_value",
        "max_value",
        "exceedances",
    )


def stratified_sample(graded: DataFrame, one_in_n: int) -> DataFrame:
    """Sample 1 in `one_in_n` results per characteristic and letter grade, by lowest id hash."""
    stratum_keys = ["char_id", "final_dql"]
    population = graded.filter(col("final_dql").isin(*LETTER_GRADES)).selectExpr(
        "result_id", *stratum_keys, "unhex(sha2(result_id, 256)) AS digest"
    )
    ranked = scan_groups(
        population,
        stratum_keys,
        ["digest", "result_id"],
        stratum_size=group_aggregate("sum", "1"),
        drawn_before=sum_preceding("1"),
    )
    return ranked.filter(f"drawn_before * {one_in_n} < stratum_size").selectExpr(
        "result_id", *stratum_keys, "stratum_size", "drawn_before + 1 AS draw_no"
    )
