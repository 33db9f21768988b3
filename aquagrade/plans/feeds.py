"""Ingest the three feeds: activity uploads, result changes and review returns.

Each load starts from the current source table and applies the new feed records together with
those applied by earlier loads into the same target. Source tables can therefore grow, and feeds
can arrive in batches, out of order or more than once.
"""

from pyspark.sql import DataFrame

from aquagrade.operators import changes, uploads
from aquagrade.operators.relational import build_join_prefilter, union_all
from aquagrade.operators.verdicts import validate_returns, get_latest_verdicts
from aquagrade.session import run_in_parallel
from aquagrade.sources.scratch import materialize
from aquagrade.sources.target import Target


def take_in_uploads(
    activities: DataFrame, lines: DataFrame, target: Target
) -> DataFrame:
    """Upsert lines into `activities` and return it. Rejected lines go to `quarantined_lines`."""
    table = target.table("activities", ["activity_id"])
    parsed = materialize(uploads.parse_lines(lines))
    rejected = uploads.filter_rejected_lines(parsed).dropDuplicates(["line_id"])
    target.table("quarantined_lines", ["line_id"]).upsert(rejected)

    accepted = uploads.accepted_lines(parsed).drop("file_name")
    if table.exists():
        accepted = accepted.unionByName(uploads.get_applied_lines(table.read()))
    latest_lines = materialize(uploads.get_latest_lines(accepted))
    return table.replace(uploads.merge_activities(activities, latest_lines))


def take_in_changes(results: DataFrame, log: DataFrame, target: Target) -> DataFrame:
    """Merge the change log into the `results` table and return its non-deleted rows.

    Invalid changes go to `quarantined_changes`.
    """
    table = target.table("results", ["result_id"])
    target.table("quarantined_changes", ["change_id"]).upsert(
        changes.filter_invalid_changes(log)
    )
    if table.exists():
        log = log.unionByName(changes.get_applied_changes(table.read()))
    latest_changes = materialize(changes.get_latest_changes(log))
    return table.replace(changes.merge_changes(results, latest_changes)).filter(
        "NOT deleted"
    )


def recheck_returns(
    results: DataFrame, returns: DataFrame, target: Target
) -> DataFrame:
    """Add to `all_returns`, rebuild `quarantined_returns` and `verdicts`, and return the verdicts.

    Earlier returns are revalidated because the results they reference may have been inserted or
    deleted since the last load.
    """
    returns_table = target.table("all_returns", ["return_id"])
    all_returns = union_all(
        [returns, returns_table.read()] if returns_table.exists() else [returns]
    )
    all_returns = returns_table.replace(all_returns.dropDuplicates(["return_id"]))
    prefiltered_results = results.filter(
        build_join_prefilter(all_returns, ["result_id"])
    )
    validated = materialize(validate_returns(all_returns, prefiltered_results))
    verdicts, _ = run_in_parallel(
        target.spark,
        lambda: target.table("verdicts", ["result_id"]).replace(
            get_latest_verdicts(validated)
        ),
        lambda: target.table("quarantined_returns", ["return_id"]).replace(
            validated.filter("reject_reason IS NOT NULL")
        ),
    )
    return verdicts
