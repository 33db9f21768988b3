"""Generate human-readable explanations of grades."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr

from aquagrade.functions.grades import review_reason
from aquagrade.operators.members import (
    COHORT_KEYS,
    repartition_unless_skewed,
    join_on_cohort,
    join_on_group_key,
)
from aquagrade.operators.quality_control import CELL_KEYS
from aquagrade.operators.relational import aggregate, with_sql_columns, null_safe_join
from aquagrade.rules import MIXED

_REVIEW_REASONS = {
    "low_coverage": "too few duplicates were taken",
    "unresolved_mixed": "no duplicate of its mixed group covers its sampling time",
    "odd_grade": "its grade is not a valid one",
    "ambient_99": "it is flagged as beyond 99 percent of the ambient values",
    "submission_and_ambient_95": (
        "it is flagged as beyond 95 percent of both its submission and the ambient values"
    ),
    "standard": "it is flagged as violating a water standard",
}

_GRADE_ORIGIN_SQL = f"""
    CASE basis
        WHEN 'own' THEN 'it is the precision grade of the result itself'
        WHEN 'spread' THEN 'the quality control of group ' || deciding_group || ' disagrees, and '
            || 'duplicate ' || deciding_duplicate || ' spreads its grade to this sampling time'
        ELSE 'in group ' || deciding_group || ', '
            || if(earned.is_own, 'its submission',
                  'another submission, ' || coalesce(other_submission, 'which has no id') || ',')
            || ' has '
            || CASE WHEN prelim_dql IS NULL THEN 'a sample of unknown activity type'
                    ELSE 'duplicates and other samples in the ratio ' || earned.cell.duplicates
                        || ':' || earned.cell.non_duplicates END
            || CASE WHEN prelim_dql IS NULL THEN ', so its coverage is unknown'
                    WHEN review_reason = 'low_coverage' THEN ', which is too few'
                    WHEN prelim_dql = '{MIXED}' THEN ', and the quality control disagrees'
                    WHEN earned.cell.by_fallback THEN '; the group has no usable quality control, '
                        || 'so the record of that submission decides'
                    ELSE ', and all quality control of the group is graded ' || prelim_dql END
    END"""


def explain(
    graded_results: DataFrame,
    cohort_groups: DataFrame,
    cell_grades: DataFrame,
    candidate_grades: DataFrame,
) -> DataFrame:
    """Explain each result's grade with the group, duplicate, submission and flags behind it."""
    grade_sources = _find_grade_sources(cohort_groups, cell_grades, candidate_grades)
    with_sources = join_on_cohort(
        graded_results, grade_sources, further_keys=["basis", "prelim_dql"]
    )
    covering_duplicate_sql = "if(start_time <= up_to.bound, up_to, past)"
    annotated = with_sql_columns(
        with_sources.withColumn("review_reason", review_reason()),
        deciding_group=f"if(basis = 'spread', {covering_duplicate_sql}.group_id, earned.group_id)",
        deciding_duplicate=f"{covering_duplicate_sql}.duplicate",
        other_submission="if(earned.is_own, NULL, earned.cell.sub_id)",
    )
    reason_cases = " ".join(
        f"WHEN '{reason}' THEN '{text}'" for reason, text in _REVIEW_REASONS.items()
    )
    candidate_labels_sql = (
        f"array_join(transform(candidates, grade -> {_grade_label_sql('grade')}), ', ')"
    )
    sentence_exprs = [
        f"'The preliminary grade is ' || {_grade_label_sql('prelim_dql')} || ': ' || {_GRADE_ORIGIN_SQL} || '.'",
        f"""if(size(candidates) > 1, 'The grades ' || {candidate_labels_sql} || ' competed across '
            || group_count || if(group_count = 1, ' membership.', ' memberships.'), NULL)""",
        f"'It needs review because ' || CASE review_reason {reason_cases} END || '.'",
        """CASE WHEN unknown_flags > 0 THEN 'Its flags are ignored because ' || unknown_flags
                    || ' of ' || n_flags || ' cannot be classified.'
                WHEN n_flags > 0 AND review_reason IS NULL
                    THEN 'Its flags do not call for review at this grade.' END""",
    ]
    return annotated.select(
        "result_id",
        "prelim_dql",
        "final_dql",
        "basis",
        "deciding_group",
        "deciding_duplicate",
        "other_submission",
        "review_reason",
        concat_ws(" ", *map(expr, sentence_exprs)).alias("explanation"),
    )


def _grade_label_sql(grade_expr: str) -> str:
    return f"if({grade_expr} = '', 'blank', coalesce({grade_expr}, 'missing'))"


def _find_grade_sources(
    cohort_groups: DataFrame, cell_grades: DataFrame, candidate_grades: DataFrame
) -> DataFrame:
    """Find the source of each cohort's candidate grades.

    A source is either a cell with that grade or the duplicates the grade was propagated from.
    The cohort's own cell takes precedence over a cell from another submission.
    """
    cells = cell_grades.join(
        aggregate(cohort_groups, CELL_KEYS, owner="min(sub_id)"), list(CELL_KEYS)
    )
    cell_fields = "sub_char, owner AS sub_id, duplicates, non_duplicates, by_fallback"
    cells = with_sql_columns(cells, cell=f"struct({cell_fields})")
    example_cells = aggregate(
        with_sql_columns(cells, basis="'group'", grade="group_dql"),
        ["actgrp_char", "basis", "grade"],
        example="min(cell)",
    )
    candidates_with_examples = null_safe_join(
        candidate_grades, example_cells, ["actgrp_char", "basis", "grade"]
    )
    cohort_candidates = with_sql_columns(
        join_on_group_key(
            null_safe_join(cohort_groups, cells, CELL_KEYS), candidates_with_examples
        ),
        prelim_dql="grade",
        is_own="group_dql <=> grade",
    )
    return aggregate(
        repartition_unless_skewed(cohort_candidates, cohort_groups),
        [*COHORT_KEYS, "basis", "prelim_dql"],
        earned="""min_by(struct(group_id, is_own, if(is_own, cell, example) AS cell),
                         struct(NOT is_own, group_id)) FILTER (WHERE basis = 'group')""",
        up_to="""max(struct(applies_until AS bound, group_id, until_by AS duplicate))
                 FILTER (WHERE applies_until IS NOT NULL)""",
        past="""min(struct(applies_after AS bound, group_id, after_by AS duplicate))
                FILTER (WHERE applies_after IS NOT NULL)""",
    )
