"""Incremental maintenance of the review table, so it matches a full regrade as results change."""

from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame

from aquagrade.operators.anomalies import finalize_grades, select_review_columns
from aquagrade.operators.changes import (
    filter_invalid_changes,
    moved_grades,
    get_latest_changes,
)
from aquagrade.operators.members import (
    COHORT_KEYS,
    UNSALTED_COHORT_KEYS,
    UNSALTED_FAMILY_KEYS,
    aggregate_by_group_set,
)
from aquagrade.operators.quality_control import (
    CELL_KEYS,
    filter_mixed_cells,
    aggregate_cell_counts,
    aggregate_cohort_counts,
)
from aquagrade.operators.relational import (
    with_sql_columns,
    null_safe_join,
    build_join_prefilter,
    keep_matching,
    salt_hot_keys,
    union_all,
)
from aquagrade.operators.resolution import (
    build_cohort_candidates,
    resolve_preliminary_grades,
    build_group_candidates,
)
from aquagrade.operators.timeline import (
    duplicate_runs,
    compute_grade_periods,
    mixed_seats,
)
from aquagrade.plans.grading import GradingRun
from aquagrade.plans.live_cells import IncrementalCellGrades
from aquagrade.plans.standing_inputs import InputLookup
from aquagrade.schemas import GRADING_COLUMNS
from aquagrade.session import run_in_parallel
from aquagrade.sources.scratch import materialize
from aquagrade.sources.target import Target
from aquagrade.sources.versions import Version

_RESULT, _GROUP = ["result_id"], ["actgrp_char"]
_BASIS = "review_basis"
_LOOKUPS = "review_lookups"

# A batch that exceeds both this change count and this share of all results affects most groups.
SMALL_BATCH_MAX_CHANGES = 500
SMALL_BATCH_MAX_SHARE = 0.01


class IncrementalReview:
    """The review table of a run, plus the state needed to update it from a change log.

    An update re-aggregates the cohorts that changed results leave or join, and then their cells.
    It regrades the results that a change can affect: those that share a group key with it, or with
    a cell that falls back on its submission key. Each stored table is read by the affected keys,
    and only changed rows are written. Inputs are looked up in bucketed copies.

    A batch that would affect most groups triggers a regrade of all groups, which is then cheaper
    and produces the same rows. The lookup tables and the review table's buckets are built lazily,
    when a small batch next needs them.
    """

    def __init__(self, run: GradingRun, target: Target) -> None:
        """Open the tables in `target`.

        If they were not built from the rules and inputs of `run`, as in a new target, they are
        rebuilt from those, and all previously applied changes are replayed.
        """
        self.run, self.target = run, target
        self.review = target.table("review_table", _RESULT, [_RESULT])
        self._bulk_review = target.table("review_table", _RESULT)
        # The version that holds the review table of `run`, if this instance wrote it.
        self._first_version: Version | None = None
        self.first_grades = target.table("first_grades", _RESULT)
        self.placed = target.table(
            "placed_results", _RESULT, [_RESULT, UNSALTED_COHORT_KEYS]
        )
        self.seats = target.table(
            "review_seats", [*COHORT_KEYS, "group_id"], [_GROUP, UNSALTED_COHORT_KEYS]
        )
        self.grades = IncrementalCellGrades(target, "review", run.rules)
        self.applied = target.table("applied_changes", _RESULT, [_RESULT])
        self.quarantine = target.table("quarantined_changes", ["change_id"])

        run.check_inputs()
        self._bulk_run = run.with_tables()
        self._bulk_run.carry_late = True
        self.inputs = InputLookup(run, target, list(GRADING_COLUMNS))
        fingerprint = {"rules": asdict(run.rules), "inputs": self.inputs.digests}
        target.ensure(_BASIS, fingerprint, self._rebuild)

    def _rebuild(self) -> None:
        self.target.retract(_LOOKUPS)
        self._bulk_run.store("ballots")
        review = self._bulk_review.replace(self._bulk_run.review)
        (self._first_version,) = self.review.folder.current()
        self.first_grades.replace(review.select("result_id", "prelim_dql", "final_dql"))
        if self.applied.exists():
            self._regrade_all(self.applied.read())

    def apply(self, changes: DataFrame) -> None:
        """Apply any subset of the change log, ignoring already applied and stale changes.

        Each table is written before the one that tracks the remaining work, so retrying the same
        changes after a failure is idempotent.
        """
        latest_changes, _ = run_in_parallel(
            self.run.spark,
            lambda: materialize(self._unapplied(get_latest_changes(changes))),
            lambda: self.quarantine.upsert(filter_invalid_changes(changes)),
        )
        n_changes = latest_changes.count()
        if (
            n_changes > SMALL_BATCH_MAX_CHANGES
            and n_changes > SMALL_BATCH_MAX_SHARE * self._n_results
        ):
            self.target.retract(_LOOKUPS)
            self._regrade_all(self._with_applied(latest_changes))
        elif n_changes:
            self.target.ensure(_LOOKUPS, {"current": True}, self._build_lookups)
            self._update_grades(latest_changes)
        self.applied.upsert(latest_changes)

    def moved_grades(self) -> DataFrame:
        """Return the results whose grades differ from the baseline before any change."""
        old = self.first_grades.read()
        new = self.review.read()
        if (
            changed_keys := self.review.keys_edited_since(self._first_version)
        ) is not None:
            prefilter = build_join_prefilter(changed_keys, _RESULT)
            old = old.filter(prefilter)
            new = new.filter(prefilter)
        return moved_grades(old, new, self.applied.read())

    @cached_property
    def _n_results(self) -> int:
        return self.run.table("results").count()

    def _with_applied(self, latest_changes: DataFrame) -> DataFrame:
        if not self.applied.exists():
            return latest_changes
        return materialize(
            get_latest_changes(union_all([latest_changes, self.applied.read()]))
        )

    def _regrade_all(self, latest_changes: DataFrame) -> None:
        """Update the review table to match the run's results with the latest change to each."""
        upserts = latest_changes.filter("change_op != 'D'")
        if self.review.folder.current() != [self._first_version]:
            self._bulk_review.amend_to(
                self._bulk_run.after_edits(latest_changes, upserts).review
            )
            return
        revised = materialize(
            select_review_columns(self._bulk_run.revise(latest_changes, upserts))
        )
        self._bulk_review.amend_to(
            revised, latest_changes.select(_RESULT).union(revised.select(_RESULT))
        )

    def _run_after(self) -> GradingRun:
        """Return a run whose results include the applied changes."""
        if not self.applied.exists():
            return self.run
        applied = self.applied.read()
        return self.run.after_edits(applied, applied.filter("change_op != 'D'"))

    def _build_lookups(self) -> None:
        run = self._run_after()
        cohort_groups = run.seats
        run_in_parallel(
            run.spark,
            self.review.prepare_lookups,
            lambda: self.placed.replace(run.placed),
            lambda: self.seats.replace(cohort_groups),
            lambda: self.grades.fill(materialize(aggregate_cell_counts(cohort_groups))),
        )

    def _unapplied(self, latest_changes: DataFrame) -> DataFrame:
        if not self.applied.exists():
            return latest_changes
        applied = self.applied.matching(latest_changes, _RESULT)
        applied = applied.selectExpr("result_id", "(changed_at, change_id) AS applied")
        is_stale = "(changed_at, change_id) <= applied"
        return null_safe_join(
            latest_changes, applied, _RESULT, "left_anti", where=is_stale
        )

    def _update_grades(self, latest_changes: DataFrame) -> None:
        changed_ids = latest_changes.select("result_id")
        upserts = latest_changes.filter("change_op != 'D'")
        old_rows, new_rows = run_in_parallel(
            self.run.spark,
            lambda: materialize(self.placed.matching(changed_ids, _RESULT)),
            lambda: materialize(self.inputs.run_for(upserts, results=upserts).place()),
        )
        changed_rows = old_rows.unionByName(new_rows)
        affected, members = run_in_parallel(
            self.run.spark,
            lambda: materialize(self._seats_of(changed_rows)),
            lambda: self._members_after(changed_rows, changed_ids, new_rows),
        )
        groups = self._recount(affected, members)
        regraded = materialize(self._regrade(groups, affected, members))
        self.review.replace_within(
            changed_ids.union(regraded.select("result_id")), regraded
        )
        self.placed.replace_within(
            changed_ids, keep_matching(members, changed_ids, _RESULT)
        )

    def _seats_of(self, changed_rows: DataFrame) -> DataFrame:
        """Return the cohort-group rows, without counts, for the cohorts of `changed_rows`."""
        return self.inputs.run_for(changed_rows).by_group(
            aggregate_by_group_set(changed_rows, UNSALTED_COHORT_KEYS)
        )

    def _members_after(
        self, changed_rows: DataFrame, changed_ids: DataFrame, new_rows: DataFrame
    ) -> DataFrame:
        """Return all results that are now in the cohorts of `changed_rows`.

        New rows are salted based on their family's current size; unchanged rows keep their salt.
        """
        unchanged = self.placed.matching(changed_rows, UNSALTED_COHORT_KEYS).join(
            changed_ids, _RESULT, "left_anti"
        )
        members = with_sql_columns(unchanged, old_salt="salt").unionByName(
            new_rows, allowMissingColumns=True
        )
        salted = salt_hot_keys(materialize(members), UNSALTED_FAMILY_KEYS, "result_id")
        return with_sql_columns(salted, salt="coalesce(old_salt, salt)").drop(
            "old_salt"
        )

    def _recount(self, affected: DataFrame, members: DataFrame) -> DataFrame:
        """Update the `affected` cohort-group rows and their cells; return the group keys to regrade."""
        cohort_counts = aggregate_cohort_counts(members, self.run.rules)
        recounted = null_safe_join(
            cohort_counts, affected.drop("activity_id"), UNSALTED_COHORT_KEYS, "inner"
        )
        self.seats.replace_within(affected.select(*UNSALTED_COHORT_KEYS), recounted)
        cells = materialize(
            aggregate_cell_counts(self.seats.matching(affected, CELL_KEYS))
        )
        return (
            self.grades.update(affected, cells)
            .select(_GROUP)
            .union(affected.select(_GROUP))
        )

    def _regrade(
        self, groups: DataFrame, affected: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Recompute the review rows of all results in `groups`."""
        spark, rules = self.run.spark, self.run.rules

        def get_current_members(cohort_keys: DataFrame) -> DataFrame:
            stored = self.placed.matching(cohort_keys, UNSALTED_COHORT_KEYS)
            unaffected = null_safe_join(
                stored,
                affected.select(*UNSALTED_COHORT_KEYS),
                UNSALTED_COHORT_KEYS,
                "left_anti",
            )
            return unaffected.unionByName(
                keep_matching(members, cohort_keys, UNSALTED_COHORT_KEYS)
            )

        def build_candidates(cohorts: DataFrame) -> DataFrame:
            cohort_groups = materialize(
                self.seats.matching(cohorts, UNSALTED_COHORT_KEYS)
            )
            cell_grades = materialize(self.grades.cells.matching(cohort_groups, _GROUP))
            mixed = mixed_seats(
                self.seats.matching(filter_mixed_cells(cell_grades), _GROUP),
                cell_grades,
            )
            mixed = materialize(mixed.filter("n_duplicates > 0"))
            periods = compute_grade_periods(
                duplicate_runs(get_current_members(mixed), mixed, rules), rules
            )
            return build_cohort_candidates(
                cohort_groups, build_group_candidates(cell_grades, periods)
            )

        cohorts = materialize(
            self.seats.matching(groups, _GROUP).select(*UNSALTED_COHORT_KEYS).distinct()
        )
        results, candidates = run_in_parallel(
            spark,
            lambda: materialize(get_current_members(cohorts)),
            lambda: build_candidates(cohorts),
        )
        flags = self.inputs.matching("anomalies", results)
        return select_review_columns(
            finalize_grades(resolve_preliminary_grades(results, candidates), flags)
        )
