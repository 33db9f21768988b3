"""Versioned outputs with atomic commits.

Every write goes to a new numbered folder and is committed only once its marker file exists, so an
interrupted job leaves either the old output or the new one. Nothing is overwritten or deleted:
concurrent readers are safe, and `superseded` lists the folders that can be expired. Each output
supports only one writer at a time.
"""

import json
import logging
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from aquagrade.sources.files import HadoopPath

log = logging.getLogger(__name__)

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_PATTERN = re.compile(r"v(\d+)")


class DamagedOutputError(OSError):
    """Raised when files required by the current state of an output are missing."""


class Version(NamedTuple):
    """A published folder. `amends` is a delta's parent version number, or None for a base."""

    number: int
    path: str
    amends: int | None
    n_bytes: int


class VersionedFolder:
    """A single output, stored as the version folders `v000001`, `v000002`, ..."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._own_delta: int | None = None

    def publish(
        self, write: Callable[[str], None], *, amends: int | None = None
    ) -> str:
        """Call `write` with a new version folder, commit that version, and return its path."""
        number = self._last_started() + 1
        path = self._path_of(number)
        write(path)
        metadata = {"amends": amends, "n_bytes": HadoopPath(self.spark, path).n_bytes()}
        HadoopPath(self.spark, f"{path}/{_PUBLISHED_MARKER}").create(
            json.dumps(metadata)
        )
        log.info("published %s", path)
        self._own_delta = None if amends is None else number
        return path

    def current(self) -> list[Version]:
        """Return the base version and deltas of the latest published state, oldest first."""
        newest_first = map(self._published, range(self._last_started(), 0, -1))
        if not (latest := next(filter(None, newest_first), None)):
            return []
        versions = [latest]
        while (parent_number := versions[0].amends) is not None:
            if not (parent := self._published(parent_number)):
                raise DamagedOutputError(
                    f"{self._path_of(parent_number)} is gone, but still needed"
                )
            versions.insert(0, parent)
        return versions

    def superseded(self) -> list[str]:
        """List the folders the current state no longer needs. Age alone cannot determine this."""
        active = [version.number for version in self.current()]
        older = (
            number for number in self._started() if number < max(active, default=0)
        )
        return [self._path_of(number) for number in older if number not in active]

    def _path_of(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def _published(self, number: int) -> Version | None:
        path = self._path_of(number)
        marker = HadoopPath(self.spark, f"{path}/{_PUBLISHED_MARKER}")
        if not marker.exists():
            return None
        version = Version(number, path, **json.loads(marker.read()))
        if HadoopPath(self.spark, path).n_bytes() < version.n_bytes + marker.n_bytes():
            raise DamagedOutputError(f"{path} has lost files")
        return version

    def _started(self) -> list[int]:
        matches = map(
            _VERSION_PATTERN.fullmatch, HadoopPath(self.spark, self.path).names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def _last_started(self) -> int:
        """Return the highest version number, whether committed or not.

        Checks this writer's last delta first, so that streams avoid listing all earlier versions.
        """
        if last_delta := self._own_delta:
            last_path, next_path = (
                HadoopPath(self.spark, self._path_of(n))
                for n in (last_delta, last_delta + 1)
            )
            if last_path.exists() and not next_path.exists():
                return last_delta
        return max(self._started(), default=0)
