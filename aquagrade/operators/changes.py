"""The log of inserts, corrections and deletes of results."""

from pyspark.sql import DataFrame

from aquagrade.operators.ordered import (
    next_non_null,
    previous_non_null,
    scan_groups,
    sum_preceding,
)
from aquagrade.operators.relational import (
    with_sql_columns,
    keep_matching,
    get_latest_per_key,
    full_join_for_merge,
)

# The columns of a result that a change sets.
EDITED_FIELDS = (
    "activity_id",
    "char_id",
    "result_value",
    "rslt_qual",
    "storet_qual",
    "unit",
    "qc_orig_dql",
    "prec_grade",
    "rslt_status",
)

_CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")

_REJECT_REASON_SQL = """
    CASE WHEN coalesce(change_op, '') NOT IN ('I', 'U', 'D') THEN 'unknown_operation'
         WHEN result_id IS NULL THEN 'no_result_id'
         WHEN changed_at IS NULL THEN 'no_time' END"""


def valid_changes(changes: DataFrame) -> DataFrame:
    """The changes that can be applied, repeated deliveries included."""
    return changes.filter(f"{_REJECT_REASON_SQL} IS NULL")


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Each distinct change that cannot be applied, with its `reject_reason`."""
    rejected = with_sql_columns(changes, reject_reason=_REJECT_REASON_SQL).filter(
        "reject_reason IS NOT NULL"
    )
    return rejected.dropDuplicates(["change_id"])


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """The latest valid change of each result."""
    return get_latest_per_key(
        valid_changes(changes), ["result_id"], _CHANGE_ORDER_COLUMNS
    )


def get_applied_changes(merged: DataFrame) -> DataFrame:
    """The changes that shaped the rows of `merge_changes`."""
    return merged.filter("last_change_id IS NOT NULL").selectExpr(
        "last_change_id AS change_id",
        "if(deleted, 'D', 'U') AS change_op",
        "last_changed_at AS changed_at",
        "result_id",
        *EDITED_FIELDS,
    )


def merge_changes(results: DataFrame, winners: DataFrame) -> DataFrame:
    """The results after one change each, with its `last_changed_at` and `last_change_id`.

    A deleted result stays as a row marked `deleted`, so that an older update cannot revive it.
    """
    merged = with_sql_columns(
        full_join_for_merge(results, winners, "result_id"),
        **{name: f"if(edit IS NULL, {name}, edit.{name})" for name in EDITED_FIELDS},
    )
    return merged.selectExpr(
        *results.columns,
        "edit.changed_at AS last_changed_at",
        "edit.change_id AS last_change_id",
        "edit.change_op <=> 'D' AS deleted",
    )


def build_version_history(results: DataFrame, changes: DataFrame) -> DataFrame:
    """The successive states of each edited result, with the period in which each held."""
    tracked = ("result_value", "prec_grade", "rslt_status")
    valid = valid_changes(changes)
    edits = valid.selectExpr(
        "result_id",
        *_CHANGE_ORDER_COLUMNS,
        "change_op = 'D' AS deleted",
        *(f"if(change_op = 'D', NULL, {name}) AS {name}" for name in tracked),
    ).dropDuplicates(["change_id"])
    originals = keep_matching(results, valid, ["result_id"])
    states = originals.selectExpr(
        "result_id", "false AS deleted", *tracked
    ).unionByName(edits, allowMissingColumns=True)

    state = f"struct(deleted, {', '.join(tracked)})"
    compared = scan_groups(
        states,
        ["result_id"],
        _CHANGE_ORDER_COLUMNS,
        state_before=previous_non_null(state),
    )
    versions = scan_groups(
        compared.filter(f"NOT (state_before <=> {state})").drop("state_before"),
        ["result_id"],
        _CHANGE_ORDER_COLUMNS,
        versions_before=sum_preceding("1"),
        valid_to=next_non_null("changed_at"),
    )
    return versions.selectExpr(
        "result_id",
        "versions_before + 1 AS version_no",
        "changed_at AS valid_from",
        "valid_to",
        "deleted",
        *tracked,
    )


def moved_grades(old: DataFrame, new: DataFrame, winners: DataFrame) -> DataFrame:
    """The results that two review tables grade differently, or that only one of them has."""
    sides = [
        review.selectExpr("result_id", f"struct(prelim_dql, final_dql) AS {side}")
        for side, review in (("old", old), ("new", new))
    ]
    moved = sides[0].join(sides[1], "result_id", "full").filter("NOT (old <=> new)")
    return moved.join(
        winners.select("result_id", "change_id"), "result_id", "left"
    ).selectExpr(
        "result_id",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                ELSE 'regraded' END AS outcome""",
        "old.prelim_dql AS old_prelim_dql",
        "old.final_dql AS old_final_dql",
        "new.prelim_dql AS new_prelim_dql",
        "new.final_dql AS new_final_dql",
        "change_id IS NOT NULL AS edited",
    )
