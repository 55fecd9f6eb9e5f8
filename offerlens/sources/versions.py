"""The versioned directory layout of a table::

    <location>/snapshots/version=3/   the full table
    <location>/changes/version=4/     all rows for the changed keys
    <location>/ranges/version=3/      the min and max key of each file, if that version is a compaction

A version is visible only once Spark writes its ``_SUCCESS`` marker, so readers never see partial writes.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from offerlens.sources import paths

SNAPSHOTS = "snapshots"
CHANGES = "changes"
RANGES = "ranges"

_PREFIX = "version="


@dataclass(frozen=True)
class Versions:
    """The versions of the table at ``location``."""

    spark: SparkSession
    location: str

    def folder(self, kind: str, version: int) -> str:
        """Return the directory for a version's snapshot, changes or key ranges."""
        return f"{self.location}/{kind}/{_PREFIX}{version}"

    def current(self) -> tuple[int, list[int]]:
        """Return the latest committed snapshot version (0 if none) and the committed changes to apply, newest first."""
        snapshot = next(
            (
                version
                for version in self._begun(SNAPSHOTS)
                if self._is_complete(SNAPSHOTS, version)
            ),
            0,
        )
        min_version = max(
            snapshot + 1, next(filter(self.is_compaction, self._begun(RANGES)), 0)
        )
        candidates = [
            version for version in self._begun(CHANGES) if version >= min_version
        ]
        return snapshot, [
            version for version in candidates if self._is_complete(CHANGES, version)
        ]

    def is_compaction(self, version: int) -> bool:
        """Return whether the version is sorted by key across its files and includes all earlier changes."""
        return self._is_complete(RANGES, version)

    def unused(self) -> int:
        """Return the next version number, skipping those used by committed or incomplete writes."""
        return 1 + max([0, *self._begun(SNAPSHOTS), *self._begun(CHANGES)])

    def superseded_folders(self) -> list[str]:
        """List directories superseded by a later version. They can be deleted once active readers have finished."""
        snapshot, changes = self.current()
        min_version = min(changes, default=snapshot)
        all_versions = [
            (kind, version)
            for kind in (SNAPSHOTS, CHANGES, RANGES)
            for version in self._begun(kind)
        ]
        return [
            self.folder(kind, version)
            for kind, version in all_versions
            if snapshot != version < min_version
        ]

    def _begun(self, kind: str) -> list[int]:
        """List version numbers, including incomplete writes, newest first."""
        suffixes = (
            name.removeprefix(_PREFIX)
            for name in paths.list_folder(self.spark, f"{self.location}/{kind}")
        )
        return sorted(
            (int(suffix) for suffix in suffixes if suffix.isdigit()), reverse=True
        )

    def _is_complete(self, kind: str, version: int) -> bool:
        return paths.exists(self.spark, f"{self.folder(kind, version)}/_SUCCESS")
