"""The grading pipeline, from the four input tables to the review table."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from aquagrade.operators.anomalies import finalize_grades, select_review_columns
from aquagrade.operators.members import (
    COHORT_KEYS,
    UNSALTED_COHORT_KEYS,
    UNSALTED_FAMILY_KEYS,
    add_composite_keys,
    join_group_links,
    repartition_by_family,
    build_group_links,
    may_have_key_collision,
    filter_pending_results,
    enrich_activities,
    enrich_results,
)
from aquagrade.operators.quality_control import (
    build_cell_metrics,
    grade_cells,
    aggregate_cohort_counts,
)
from aquagrade.operators.relational import (
    with_sql_columns,
    prefiltered_anti_join,
    build_join_prefilter,
    prefiltered_semi_join,
    salt_hot_keys,
)
from aquagrade.operators.resolution import (
    OWN_GRADE_SQL,
    build_cohort_candidates,
    find_changed_cohorts,
    resolve_preliminary_grades,
    build_group_candidates,
)
from aquagrade.operators.timeline import (
    duplicate_runs,
    compute_grade_periods,
    mixed_seats,
)
from aquagrade.rules import DEFAULT_RULES, GradingRules
from aquagrade.schemas import GRADING_COLUMNS, REVIEW_PASSTHROUGH_COLUMNS, TABLE_SCHEMAS
from aquagrade.session import run_in_parallel
from aquagrade.sources.readers import Source, read_table
from aquagrade.sources.scratch import materialize


class GradingRun:
    """A grading pipeline whose steps are exposed as lazily built, cached properties.

    A job computes only the steps it uses and opens only the tables it needs. Steps with several
    downstream consumers are materialized once to scratch tables.

    Args:
        carry: Extra result or activity columns to pass through with each result.
        carry_late: Whether to defer the extra result columns until `graded`, where they are
            joined on the unique result id. They are then shuffled once instead of three times.
        screen_flags: Whether unflagged results skip the shuffle on result id. This benefits jobs
            that read `graded` by cohort.
        tables: DataFrames that override the source tables, such as `results=df`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source | None = None,
        rules: GradingRules = DEFAULT_RULES,
        carry: Sequence[str] = (),
        *,
        carry_late: bool = False,
        screen_flags: bool = False,
        **tables: DataFrame,
    ) -> None:
        self.spark = spark
        self.source = source
        self.rules = rules
        self.carry = tuple(carry)
        self.carry_late = carry_late
        self.screen_flags = screen_flags
        self._tables = {
            name: df.select(self._columns(name)) for name, df in tables.items()
        }

    def _columns(self, table: str) -> list[str]:
        return [
            *GRADING_COLUMNS[table],
            *(name for name in self.carry if _get_source_table(name) == table),
        ]

    def table(self, name: str) -> DataFrame:
        """Return one of the four input tables, pruned to the columns this run needs."""
        if name not in self._tables:
            self._tables[name] = read_table(
                self.spark, self.source, name, self._columns(name)
            )
        return self._tables[name]

    def check_inputs(self) -> None:
        """Open all four input tables to fail fast on an invalid schema."""
        if unopened := [name for name in GRADING_COLUMNS if name not in self._tables]:
            run_in_parallel(
                self.spark, *(partial(self.table, name) for name in unopened)
            )

    def store(self, *steps: str) -> None:
        """Materialize additional steps for a job that reads them more than once."""
        for step in steps:
            setattr(self, step, materialize(getattr(self, step)))

    def with_tables(self, **tables: DataFrame) -> "GradingRun":
        """Return a new run with the same settings and the given input tables overridden."""
        options = {"carry_late": self.carry_late, "screen_flags": self.screen_flags}
        tables = self._tables | tables
        return GradingRun(
            self.spark, self.source, self.rules, self.carry, **options, **tables
        )

    def around(self, key: str) -> "GradingRun":
        """Return a run limited to results that can affect a characteristic's or group key's grades."""
        return self.with_tables(
            results=self.table("results").filter(may_have_key_collision(key))
        )

    def after_edits(self, edited_ids: DataFrame, upserts: DataFrame) -> "GradingRun":
        """Return a run with the results in `edited_ids` removed and `upserts` added."""
        results = self.table("results")
        unchanged = prefiltered_anti_join(results, edited_ids, ["result_id"])
        return self.with_tables(
            results=unchanged.unionByName(upserts.select(results.columns))
        )

    def revise(self, edited_ids: DataFrame, upserts: DataFrame) -> DataFrame:
        """Incrementally recompute the `graded` rows that these edits may have changed.

        Only the edited results are re-enriched, and only their cohorts are re-aggregated. Other
        results keep their grade unless their cohort's candidate grades have changed. Call
        `store("ballots")` first to avoid recomputation.
        """
        activity_filter = build_join_prefilter(upserts, ["activity_id"])
        activity_tables = {
            name: self.table(name).filter(activity_filter)
            for name in ("activities", "memberships")
        }
        added, removed, unchanged = run_in_parallel(
            self.spark,
            lambda: self.with_tables(results=upserts, **activity_tables).placed,
            lambda: prefiltered_semi_join(self.placed, edited_ids, ["result_id"]),
            lambda: prefiltered_anti_join(self.placed, edited_ids, ["result_id"]),
        )
        edited_cohorts = materialize(
            added.unionByName(removed).select(*UNSALTED_COHORT_KEYS)
        )
        edited_filter = build_join_prefilter(edited_cohorts, UNSALTED_COHORT_KEYS)

        updated_run = self.with_tables()
        updated_run.placed = unchanged.unionByName(added)
        updated_counts = self._store_seats(updated_run.placed.filter(edited_filter))
        updated_run.seats = self.seats.filter(~edited_filter).unionByName(
            updated_counts
        )
        updated_run.store("ballots")

        changed_filter = build_join_prefilter(
            materialize(find_changed_cohorts(self.ballots, updated_run.ballots)),
            COHORT_KEYS,
        )
        old_grades = resolve_preliminary_grades(
            unchanged.filter(changed_filter), self.ballots.filter(changed_filter)
        )
        old_and_new_grades = resolve_preliminary_grades(
            with_sql_columns(old_grades, old_dql="prelim_dql"),
            updated_run.ballots.filter(changed_filter),
        )
        regraded = old_and_new_grades.filter("NOT (prelim_dql <=> old_dql)").drop(
            "old_dql"
        )
        affected = materialize(
            regraded.unionByName(
                resolve_preliminary_grades(
                    added, updated_run.ballots.filter(edited_filter)
                )
            )
        )

        result_filter = build_join_prefilter(affected, ["result_id"])
        result_tables = {
            name: self.table(name).filter(result_filter)
            for name in ("results", "anomalies")
        }
        final_run = self.with_tables(**result_tables).after_edits(edited_ids, upserts)
        final_run.preliminary = affected
        return final_run.graded

    @cached_property
    def pending(self) -> DataFrame:
        """The results to be graded."""
        return filter_pending_results(self.table("results"), self.rules).drop(
            "rslt_status"
        )

    @cached_property
    def activities(self) -> DataFrame:
        """The activities enriched with their group sets."""
        return enrich_activities(self.table("activities"), self.table("memberships"))

    @cached_property
    def links(self) -> DataFrame:
        """The distinct memberships, plus a link to the shared group for ungrouped activities."""
        return build_group_links(self.table("memberships"), self.rules)

    def place(self) -> DataFrame:
        """Return the rows of `placed` without materializing them, for jobs that read them once."""
        results = self.pending.drop(*self.carry) if self.carry_late else self.pending
        return enrich_results(results, self.activities)

    def by_group(self, df: DataFrame) -> DataFrame:
        """Expand results or cohorts to one row per distinct group and add the composite keys."""
        return add_composite_keys(join_group_links(df, self.links))

    def seat(self, enriched_results: DataFrame) -> DataFrame:
        """Aggregate counts per cohort and expand them to one row per cohort and group."""
        return self.by_group(aggregate_cohort_counts(enriched_results, self.rules))

    def _store_seats(self, salted_results: DataFrame) -> DataFrame:
        """Materialize the rows of `seat`. Only one activity's memberships are needed per cohort."""
        cohorts = materialize(
            aggregate_cohort_counts(repartition_by_family(salted_results), self.rules)
        )
        memberships = self.table("memberships").filter(
            build_join_prefilter(cohorts, ["activity_id"])
        )
        return materialize(self.with_tables(memberships=memberships).by_group(cohorts))

    @cached_property
    def placed(self) -> DataFrame:
        """The pending results enriched with their activity and group set, with hot keys salted."""
        return salt_hot_keys(
            materialize(self.place()), UNSALTED_FAMILY_KEYS, "result_id"
        )

    @cached_property
    def seats(self) -> DataFrame:
        """The counts used for grading, with one row per cohort and group."""
        return self._store_seats(self.placed)

    @cached_property
    def cell_grades(self) -> DataFrame:
        """The `group_dql` of each cell."""
        return materialize(grade_cells(build_cell_metrics(self.seats), self.rules))

    @cached_property
    def mixed_seats(self) -> DataFrame:
        """The rows of `seats` for groups with conflicting QC grades."""
        return mixed_seats(self.seats, self.cell_grades)

    @cached_property
    def runs(self) -> DataFrame:
        """The run-length encoded timeline of QC duplicates in each mixed group."""
        return duplicate_runs(self.placed, self.mixed_seats, self.rules)

    @cached_property
    def periods(self) -> DataFrame:
        """The time ranges in which each grade applies for each mixed group."""
        return compute_grade_periods(self.runs, self.rules)

    @cached_property
    def offers(self) -> DataFrame:
        """The candidate grades that each group key propagates to its members."""
        return build_group_candidates(self.cell_grades, self.periods)

    @cached_property
    def ballots(self) -> DataFrame:
        """The candidate grades for each cohort, collected from its groups."""
        return build_cohort_candidates(self.seats, self.offers)

    @cached_property
    def preliminary(self) -> DataFrame:
        """The rows of `placed` with their `candidates`, `basis` and `prelim_dql`."""
        # Results with their own grade need no cohort candidates, so they can skip the shuffle.
        with_own_grade = resolve_preliminary_grades(
            self.placed.filter(f"{OWN_GRADE_SQL} IS NOT NULL"), self.ballots.limit(0)
        )
        return resolve_preliminary_grades(
            self.placed.filter(f"{OWN_GRADE_SQL} IS NULL"), self.ballots
        ).unionByName(with_own_grade)

    @cached_property
    def graded(self) -> DataFrame:
        """The rows of `preliminary` with their flag counts and `final_dql`."""
        self.check_inputs()
        preliminary = self.preliminary
        flags = self.table("anomalies")
        if self.carry_late:
            result_columns = [
                name for name in self.pending.columns if name != "result_id"
            ]
            preliminary = preliminary.drop(*result_columns).join(
                self.pending, "result_id"
            )
        flag_prefilter = (
            build_join_prefilter(flags, ["result_id"]) if self.screen_flags else None
        )
        return finalize_grades(preliminary, flags, flag_prefilter)

    @cached_property
    def review(self) -> DataFrame:
        """The review table."""
        if not set(REVIEW_PASSTHROUGH_COLUMNS) <= set(self.carry):
            raise ValueError(
                "the review table needs a run with carry=schemas.REVIEW_CARRY"
            )
        return select_review_columns(self.graded)


def _get_source_table(column: str) -> str:
    return "results" if column in TABLE_SCHEMAS["results"].names else "activities"
