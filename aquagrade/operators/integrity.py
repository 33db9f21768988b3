"""Data quality checks for input problems that silently change grades.

Row-level checks run during the scan. Orphaned and duplicate keys are detected from the key
columns alone, and full rows are then fetched only for the few offending keys.
"""

import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from aquagrade.functions.grades import anomaly_code
from aquagrade.operators.relational import (
    aggregate,
    null_safe_join,
    build_bloom_filter,
    union_all,
)
from aquagrade.rules import LETTER_GRADES, GradingRules
from aquagrade.session import run_in_parallel
from aquagrade.sources.scratch import materialize

# Table -> (check name, foreign key, referenced table).
_FOREIGN_KEY_CHECKS = {
    "results": ("result_without_activity", "activity_id", "activities"),
    "activities": ("activity_without_group", "activity_id", "named_memberships"),
    "memberships": ("membership_without_activity", "activity_id", "activities"),
    "anomalies": ("anomaly_without_result", "result_id", "results"),
}

# Table -> (check name, unique key columns). Each row after the first for a key is a violation.
_UNIQUENESS_CHECKS = {
    "memberships": ("membership_repeated", ("activity_id", "group_id")),
    "anomalies": ("anomaly_repeated", ("result_id", "anomaly_type")),
}


def _build_row_checks(rules: GradingRules) -> dict[str, dict[str, Column]]:
    """Return the row-level failure conditions, keyed by table and check name."""
    status = col("rslt_status")
    loosely_matches_status = status.rlike(rf"(?i)\A *{re.escape(rules.status)} *\z")
    return {
        "results": {
            "result_odd_grade": ~col("prec_grade").isin("", *LETTER_GRADES),
            "result_odd_status": (status != rules.status) & loosely_matches_status,
        },
        "activities": {
            "activity_null_type": isnull("activity_type"),
            "activity_null_time": isnull("start_time"),
            "activity_null_submission": isnull("sub_id"),
        },
        "anomalies": {"anomaly_unknown_type": anomaly_code().isNull()},
    }


def find_violations(tables: Mapping[str, DataFrame], rules: GradingRules) -> DataFrame:
    """Return each distinct failing row per `check_name` as JSON, with its violation count."""
    reference_tables = {
        **tables,
        "named_memberships": tables["memberships"].filter("group_id IS NOT NULL"),
    }
    check_tasks: list[Callable[[], DataFrame]] = [
        *(
            partial(_find_failing_rows, tables[table], checks)
            for table, checks in _build_row_checks(rules).items()
        ),
        *(
            partial(
                _find_orphan_rows,
                tables[table],
                name,
                key,
                reference_tables[referenced_table],
            )
            for table, (name, key, referenced_table) in _FOREIGN_KEY_CHECKS.items()
        ),
        *(
            partial(_find_duplicate_rows, tables[table], *check)
            for table, check in _UNIQUENESS_CHECKS.items()
        ),
    ]
    violations = union_all(
        run_in_parallel(tables["results"].sparkSession, *check_tasks)
    )
    violation_counts = aggregate(
        violations, ["check_name", "record"], bad_rows="sum(bad_rows)"
    )
    return violation_counts.filter("bad_rows > 0").select(
        "check_name", "bad_rows", "record"
    )


def _to_violations(
    rows: DataFrame, check_name: Column, *extra_columns: str
) -> DataFrame:
    record = to_json(struct("*")).alias("record")
    return rows.select(
        check_name.alias("check_name"), lit(1).alias("bad_rows"), record, *extra_columns
    )


def _find_failing_rows(rows: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    failed_checks = [when(condition, name) for name, condition in checks.items()]
    failing_rows = rows.filter(coalesce(*failed_checks).isNotNull())
    return _to_violations(failing_rows, explode(array(*failed_checks))).filter(
        "check_name IS NOT NULL"
    )


def _find_orphan_rows(
    rows: DataFrame, name: str, key: str, partners: DataFrame
) -> DataFrame:
    tagged_keys = rows.selectExpr(key, "false AS is_partner").union(
        partners.selectExpr(key, "true")
    )
    key_matches = aggregate(
        tagged_keys, [key], has_partner=f"any(is_partner) AND {key} IS NOT NULL"
    )
    return _to_violations(
        _filter_by_keys(rows, key_matches.filter("NOT has_partner").select(key)),
        lit(name),
    )


def _find_duplicate_rows(
    rows: DataFrame, name: str, keys: tuple[str, ...]
) -> DataFrame:
    """Return all rows with a duplicate key, plus a -1 row per key to offset its first occurrence."""
    duplicate_keys = aggregate(rows, keys, n="count(*)").filter("n > 1").select(*keys)
    violations = _to_violations(_filter_by_keys(rows, duplicate_keys), lit(name), *keys)
    first_row_offsets = aggregate(
        violations, ["check_name", *keys], bad_rows="-1", record="min(record)"
    )
    return violations.unionByName(first_row_offsets).drop(*keys)


def _filter_by_keys(rows: DataFrame, distinct_keys: DataFrame) -> DataFrame:
    materialized_keys = materialize(distinct_keys)
    keys = distinct_keys.columns
    return null_safe_join(
        rows.filter(build_bloom_filter(materialized_keys, keys)),
        materialized_keys,
        keys,
        "left_semi",
    )


def count_violations(
    violations: DataFrame, tables: Mapping[str, DataFrame], rules: GradingRules
) -> DataFrame:
    """Return `bad_rows` and the table's row count for every check, including those that passed."""

    def count_table_rows(table: str) -> DataFrame:
        key_check_names = [
            checks[table][0]
            for checks in (_FOREIGN_KEY_CHECKS, _UNIQUENESS_CHECKS)
            if table in checks
        ]
        check_names = lit([*key_check_names, *_build_row_checks(rules).get(table, ())])
        row_count = aggregate(tables[table], [], table_rows="count(*)")
        return row_count.withColumn("check_name", explode(check_names))

    totals = aggregate(violations, ["check_name"], bad_rows="sum(bad_rows)")
    return (
        union_all(map(count_table_rows, tables))
        .join(totals, "check_name", "left")
        .selectExpr("check_name", "coalesce(bad_rows, 0) AS bad_rows", "table_rows")
    )
