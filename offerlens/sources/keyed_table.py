"""Upserts on plain Parquet files.

Every write appends a new table version (see ``versions``) and never modifies existing files. An interrupted
job therefore leaves the previous state readable, and a job can read the table it is about to update. Only one
writer per table is supported at a time.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from offerlens.operators.membership import drop_keys
from offerlens.operators.skew import join_summary
from offerlens.schemas import column_names
from offerlens.sources.tables import empty_table
from offerlens.sources.versions import CHANGES, RANGES, SNAPSHOTS, Versions

# Maximum number of lookup keys for predicate pushdown and for file pruning by key range, respectively.
_MAX_FILTER_KEYS = 200
_MAX_LISTED_KEYS = 100_000

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class KeyedTable:
    """A table whose rows are replaced by key; a key may have any number of rows.

    ``initial`` provides the table's contents before its first snapshot. After ``max_changes`` upserts, the changes
    are compacted into one version, which limits read amplification while rewriting only changed data. Only
    ``compact`` merges them into the snapshot.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]
    initial: DataFrame | None = None
    max_changes: int = 24

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_of``. Later writes don't affect them.

        Files in compacted snapshots and compacted changes are pruned by key range.
        """
        snapshot, versions = self._versions.current()
        if not (snapshot or versions) and self.initial is None:
            return empty_table(self.spark, self.schema)
        key_values = None if keys_of is None else self._first_key_values(keys_of)
        base_df = self._narrowed(self._base(snapshot, key_values), keys_of, key_values)
        if not versions:
            return base_df
        changes = self._narrowed(
            self._load(CHANGES, versions, key_values), keys_of, key_values
        )
        if keys_of is None and (snapshot or self.initial is not None):
            unchanged = drop_keys(base_df, changes.select(*self.keys))
        else:
            unchanged = join_summary(
                base_df, changes.select(*self.keys).distinct(), self.keys, "left_anti"
            )
        return unchanged.unionByName(
            self._newest(changes) if len(versions) > 1 else changes.drop("version")
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Replace all rows for the keys in ``df``, leave other keys unchanged, and return the written rows."""
        _, versions = self._versions.current()
        if len(versions) >= self.max_changes:
            self._commit_sorted(CHANGES, self._newest(self._load(CHANGES, versions)))
        return self._commit(CHANGES, self._versions.unused(), df)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._commit(SNAPSHOTS, self._versions.unused(), df)

    def compact(self) -> None:
        """Compact the base rows and all changes into a snapshot that is range-partitioned by key."""
        self._commit_sorted(SNAPSHOTS, self.read())

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, self.location)

    def _base(self, snapshot: int, key_values: list | None) -> DataFrame:
        if snapshot:
            return self._load(SNAPSHOTS, [snapshot], key_values).drop("version")
        if self.initial is None:
            return empty_table(self.spark, self.schema)
        return self.initial.select(column_names(self.schema))

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_versions = changes.groupBy(*self.keys).agg(
            F.max("version").alias("version")
        )
        return join_summary(
            changes, latest_versions, [*self.keys, "version"], "left_semi"
        ).drop("version")

    def _load(
        self, kind: str, versions: list[int], key_values: list | None = None
    ) -> DataFrame:
        """Read the given versions. Only the last (oldest) one can be a compaction."""
        schema = f"{self.schema}, version INT"
        locations = [self._versions.folder(kind, version) for version in versions]
        if key_values is not None and self._versions.is_compaction(versions[-1]):
            locations[-1:] = [
                f"{locations[-1]}/{name}"
                for name in self._files_holding(key_values, versions[-1])
            ]
        if not locations:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.location}/{kind}")
            .parquet(*locations)
        )

    def _first_key_values(self, keys_of: DataFrame) -> list | None:
        """Return the distinct values of the first key column, or None if there are too many for pruning to help."""
        values = [
            value
            for (value,) in keys_of.select(self.keys[0])
            .distinct()
            .head(_MAX_LISTED_KEYS + 1)
        ]
        return values if len(values) <= _MAX_LISTED_KEYS else None

    def _files_holding(self, key_values: list, version: int) -> list[str]:
        """Return the files of a compacted version whose key range contains any of ``key_values``."""

        def nulls_first_key(value: object) -> tuple:
            return value is not None, value

        sorted_keys = sorted(map(nulls_first_key, key_values))
        return [
            file
            for file, (lower,), (upper,) in self.spark.read.parquet(
                self._versions.folder(RANGES, version)
            ).collect()
            if bisect_left(sorted_keys, nulls_first_key(lower))
            < bisect_right(sorted_keys, nulls_first_key(upper))
        ]

    def _narrowed(
        self, df: DataFrame, keys_of: DataFrame | None, values: list | None
    ) -> DataFrame:
        """Filter ``df`` to the keys in ``keys_of``. Small key sets use an IN filter to enable predicate pushdown."""
        if keys_of is None:
            return df
        if (
            len(self.keys) == 1
            and values is not None
            and len(values) <= _MAX_FILTER_KEYS
            and None not in values
        ):
            return df.filter(col(self.keys[0]).isin(values))
        return join_summary(
            df, keys_of.select(*self.keys).distinct(), self.keys, "left_semi"
        )

    def _commit(self, kind: str, version: int, df: DataFrame) -> DataFrame:
        folder = self._versions.folder(kind, version)
        df.select(column_names(self.schema)).write.options(
            **_SUCCESS_MARKER_OPTIONS
        ).parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def _commit_sorted(self, kind: str, df: DataFrame) -> None:
        version = self._versions.unused()
        # Sorting by the row hash as well lets a skewed key span multiple tasks and files.
        written = self._commit(
            kind, version, df.orderBy(*self.keys, xxhash64(*df.columns))
        )
        key = struct(self.keys[0])
        by_file = written.groupBy(col("_metadata.file_name").alias("file"))
        key_ranges = by_file.agg(F.min(key).alias("first"), F.max(key).alias("last"))
        key_ranges.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            self._versions.folder(RANGES, version)
        )
