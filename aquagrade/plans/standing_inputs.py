"""Bucketed lookup copies of the inputs that stay static while results arrive or change."""

from collections.abc import Sequence
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame

from aquagrade.operators.relational import content_digest
from aquagrade.plans.grading import GradingRun
from aquagrade.session import run_in_parallel
from aquagrade.sources.stored_table import StoredTable
from aquagrade.sources.target import Target

# The lookup key column of each static input. Its values are not necessarily unique.
_LOOKUP_KEYS = {
    "activities": "activity_id",
    "memberships": "activity_id",
    "anomalies": "result_id",
}


class InputLookup:
    """Looks up the activities, memberships and flags of a few results without a full table scan.

    The first lookup copies the tables into the target as `keyed_<table>`, bucketed by their keys.
    Later jobs reuse a copy as long as the source content is unchanged.

    Args:
        names: The tables of `run` that the job depends on.
    """

    def __init__(self, run: GradingRun, target: Target, names: Sequence[str]) -> None:
        self.run = run
        self.target = target
        self.names = names
        self._copies: dict[str, StoredTable] = {}
        self._copying = Lock()

    @cached_property
    def digests(self) -> dict[str, str]:
        """The content digest of each table, keyed by table name."""
        digest_tasks = (
            partial(content_digest, self.run.table(name)) for name in self.names
        )
        return dict(
            zip(self.names, run_in_parallel(self.run.spark, *digest_tasks), strict=True)
        )

    def matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows of a table whose lookup key appears in the materialized `keys_df`."""
        with self._copying:
            if not self._copies:
                copy_tasks = (
                    partial(self._current_copy, table)
                    for table in self.names
                    if table in _LOOKUP_KEYS
                )
                self._copies = dict(run_in_parallel(self.run.spark, *copy_tasks))
        return self._copies[name].matching(keys_df, [_LOOKUP_KEYS[name]])

    def run_for(self, keys_df: DataFrame, **tables: DataFrame) -> GradingRun:
        """Return a run restricted to the activities in the materialized `keys_df`."""
        tables |= {
            name: self.matching(name, keys_df) for name in ("activities", "memberships")
        }
        return self.run.with_tables(**tables)

    def _current_copy(self, name: str) -> tuple[str, StoredTable]:
        copy = self.target.table(
            f"keyed_{name}", [_LOOKUP_KEYS[name]], [[_LOOKUP_KEYS[name]]]
        )
        fingerprint = {"content": self.digests[name]}
        self.target.ensure(
            f"keyed_{name}_basis",
            fingerprint,
            lambda: copy.replace(self.run.table(name)),
        )
        return name, copy
