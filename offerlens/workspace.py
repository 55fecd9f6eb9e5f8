"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from offerlens.session import session_defaults
from offerlens.sources import paths

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory, which Python removes on exit."""
    return tempfile.TemporaryDirectory(prefix="offerlens-", ignore_cleanup_errors=True)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, falling back to a temporary one in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file://{_local_scratch().name}"


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    location = f"{scratch_root(spark)}/offerlens-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"
    _log.info("Scratch folder for %s: %s", label, location)
    return location


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage and lets Spark plan later joins from the table's actual size. The table exists
    until it is passed to ``drop_materialized`` or the application exits.
    """
    spark = rows.sparkSession
    location = new_scratch_location(spark, label)
    rows.write.parquet(location)
    file_system, path = paths.resolve_path(spark, location)
    file_system.deleteOnExit(path)
    table = spark.read.schema(rows.schema).parquet(location)
    _staged_folders[table] = location
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call this only after their last read.

    Raises ``ValueError`` for any other DataFrame, or for a table that was already dropped.
    """
    for table in tables:
        if table not in _staged_folders:
            raise ValueError("Only a staged table can be discarded, and only once.")
        file_system, path = paths.resolve_path(
            table.sparkSession, _staged_folders.pop(table)
        )
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    # Without this setting, AQE can't coalesce the small shuffle partitions of a cached result.
    with session_defaults(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
