"""Validate and apply verdicts from manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nvl2, translate, trim, when

from aquagrade.functions.grades import review_reason
from aquagrade.operators.members import filter_pending_results
from aquagrade.operators.ordered import nulls_last, add_row_number
from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    join_low_cardinality,
    null_safe_join,
)
from aquagrade.rules import LETTER_GRADES, NEEDS_REVIEW, POOR_GRADES, GradingRules

_GRADE_LETTERS = "".join(LETTER_GRADES)
_VERDICT_COLUMNS = ("return_id", "reviewer_id", "decided_at", "reviewed_dql", "dql_cmt")


def validate_returns(returns: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """Deduplicate review returns, set `reject_reason` on invalid ones and normalize valid grades.

    `results` can be omitted if the caller already joins the returns to known results.
    """
    returns = returns.dropDuplicates(["return_id"])
    is_unknown_result = col("result_id").isNull()
    if results is not None:
        returns = null_safe_join(
            returns, results.selectExpr("result_id", "true AS known"), ["result_id"]
        )
        is_unknown_result = col("known").isNull()
    grade = translate(trim("reviewed_dql"), _GRADE_LETTERS.lower(), _GRADE_LETTERS)
    reason = (
        when(grade.isNull() | ~grade.isin(*LETTER_GRADES), "invalid_grade")
        .when(col("decided_at").isNull(), "no_time")
        .when(is_unknown_result, "unknown_result")
    )
    return returns.withColumns(
        {"reject_reason": reason, "reviewed_dql": nvl2(reason, "reviewed_dql", grade)}
    ).drop("known")


def get_latest_verdicts(
    validated: DataFrame, columns: Sequence[str] = _VERDICT_COLUMNS
) -> DataFrame:
    """Get the latest valid review return per result, with the count of valid ones in `verdicts`.

    Spark shuffles all of `columns`, even those that are unused downstream.
    """
    verdict_struct = f"struct({', '.join(columns)})"
    return aggregate(
        validated.filter("reject_reason IS NULL"),
        ["result_id"],
        latest=f"max_by({verdict_struct}, struct(decided_at, return_id))",
        verdicts="count(*)",
    ).selectExpr("result_id", "latest.*", "verdicts")


def find_open_reviews(graded: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return results that need review and have no verdict, numbered oldest first per submission."""
    reason = coalesce(review_reason(), lit("standard"))
    unreviewed = (
        graded.filter(col("final_dql") == NEEDS_REVIEW)
        .select(
            "result_id", "sub_id", "start_time", "prelim_dql", reason.alias("reason")
        )
        .join(verdicts, "result_id", "left_anti")
    )
    queued = add_row_number(
        unreviewed, ["sub_id"], [*nulls_last("start_time"), "result_id"], "queue_no"
    )
    return queued.select(
        "result_id", "sub_id", "queue_no", "start_time", "prelim_dql", "reason"
    )


def summarize_outcomes_by_reason(graded: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count results, verdicts, and confirmed and poor grades per review reason (or 'none')."""
    with_verdicts = graded.join(verdicts, "result_id", "left").withColumns(
        {
            "reason": coalesce(review_reason(), lit("none")),
            "is_poor": col("reviewed_dql").isin(*POOR_GRADES),
        }
    )
    return aggregate(
        with_verdicts,
        ["reason"],
        n_results="count(*)",
        n_verdicts="count(is_poor)",
        n_confirmed="count_if(reviewed_dql = prelim_dql)",
        n_poor="count_if(is_poor)",
        poor_share="try_divide(count_if(is_poor), count(is_poor))",
    )


def apply_final_grades(
    results: DataFrame,
    graded: DataFrame,
    verdicts: DataFrame,
    rules: GradingRules,
    *,
    spare_usual: bool = False,
) -> DataFrame:
    """Set `agency_dql` on graded results to the verdict, or else the automatic letter grade.

    Only results that are pending under `rules` are shuffled. With `spare_usual`, results with the
    most common outcome also skip the shuffle, which helps with wide rows. In that case, `graded`
    must contain every pending result.
    """
    automatic_grade = when(col("final_dql").isin(*LETTER_GRADES), col("final_dql"))
    grade_updates = graded.join(verdicts, "result_id", "left").select(
        "result_id", "reviewed_dql", automatic_grade.alias("automatic_dql")
    )
    pending = filter_pending_results(results, rules)
    if spare_usual:
        joined = join_low_cardinality(pending, grade_updates, "result_id")
    else:
        joined = pending.join(grade_updates, "result_id", "left")
    non_pending = results.filter(~col("rslt_status").eqNullSafe(rules.status))
    return with_sql_columns(
        joined.unionByName(non_pending, allowMissingColumns=True),
        agency_dql="coalesce(reviewed_dql, automatic_dql, agency_dql)",
        graded_by="""
            CASE WHEN reviewed_dql IS NOT NULL THEN 'reviewer'
                 WHEN automatic_dql IS NOT NULL THEN 'rules'
                 ELSE 'kept' END""",
    ).drop("reviewed_dql", "automatic_dql")


def release_grades(
    graded: DataFrame, verdicts: DataFrame, results: DataFrame
) -> DataFrame:
    """Add `outcome` and `released_dql`, which is null for pending or reopened results.

    A verdict is outdated if its result changed after the verdict was made. `results` is the
    output of `merge_changes`.
    """
    changed = results.filter("last_changed_at IS NOT NULL").select(
        "result_id", "last_changed_at"
    )
    verdict_status = verdicts.join(changed, "result_id", "left").selectExpr(
        "result_id", "reviewed_dql", "last_changed_at > decided_at AS is_outdated"
    )
    outcome = (
        when(col("is_outdated"), "reopened")
        .when(col("reviewed_dql").isNotNull(), "reviewer")
        .when(col("final_dql").isin(*LETTER_GRADES), "rules")
        .otherwise("pending")
    )
    return with_sql_columns(
        graded.join(verdict_status, "result_id", "left").withColumn("outcome", outcome),
        released_dql="""
            CASE outcome WHEN 'reviewer' THEN reviewed_dql WHEN 'rules' THEN final_dql END""",
    ).drop("reviewed_dql", "is_outdated")
