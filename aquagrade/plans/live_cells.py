"""Maintain group grades incrementally from running cell counts."""

from pyspark.sql import DataFrame

from aquagrade.operators.quality_control import (
    CELL_KEYS,
    build_cell_metrics,
    grade_cells,
    build_submission_profile,
)
from aquagrade.operators.relational import null_safe_join
from aquagrade.rules import GradingRules
from aquagrade.session import run_in_parallel
from aquagrade.sources.scratch import materialize
from aquagrade.sources.target import Target

_GROUP = ["actgrp_char"]
_SUBMISSION = ["sub_char"]


class IncrementalCellGrades:
    """Maintains cell counts and grades in `<name>_cells`, and profiles in `<name>_submissions`."""

    def __init__(self, target: Target, name: str, rules: GradingRules) -> None:
        self.cells = target.table(f"{name}_cells", CELL_KEYS, [_GROUP, _SUBMISSION])
        self.submissions = target.table(
            f"{name}_submissions", _SUBMISSION, [_SUBMISSION]
        )
        self.rules = rules

    def fill(self, cell_counts: DataFrame) -> DataFrame:
        """Rebuild both tables and return the graded cells.

        `cell_counts` is the materialized output of `aggregate_cell_counts` for all cells.
        """
        profiles = self.submissions.replace(build_submission_profile(cell_counts))
        return self.cells.replace(self._graded(cell_counts, profiles))

    def update(self, changed_cells: DataFrame, cell_counts: DataFrame) -> DataFrame:
        """Upsert the materialized `cell_counts`, deleting any `changed_cells` that have no counts.

        Returns the regraded cells: all cells in the changed groups, and in groups with a cell that
        falls back on a changed submission key. No other cells are read or written, and the update
        is idempotent.
        """

        def load_updated_cells(lookup_keys: DataFrame, columns: list[str]) -> DataFrame:
            unchanged = null_safe_join(
                self.cells.matching(lookup_keys, columns),
                changed_cells,
                CELL_KEYS,
                "left_anti",
            )
            return materialize(
                unchanged.unionByName(cell_counts, allowMissingColumns=True)
            )

        submission_cells = load_updated_cells(changed_cells, _SUBMISSION)
        affected_groups = changed_cells.select(_GROUP).union(
            submission_cells.filter("by_fallback").select(_GROUP)
        )
        profiles = build_submission_profile(submission_cells)
        group_cells, _ = run_in_parallel(
            changed_cells.sparkSession,
            lambda: load_updated_cells(affected_groups, _GROUP).select(
                cell_counts.columns
            ),
            lambda: self.submissions.replace_within(
                changed_cells.select(_SUBMISSION), profiles
            ),
        )
        regraded = self._graded(
            group_cells, self.submissions.matching(group_cells, _SUBMISSION)
        )
        regraded = materialize(regraded)
        self.cells.replace_within(affected_groups, regraded)
        return regraded

    def _graded(self, cell_counts: DataFrame, profiles: DataFrame) -> DataFrame:
        return cell_counts.join(
            grade_cells(build_cell_metrics(cell_counts, profiles), self.rules),
            list(CELL_KEYS),
        )
