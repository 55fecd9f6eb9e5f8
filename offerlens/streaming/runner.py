"""Helpers for starting streaming queries and awaiting their termination.

A query resumes from its ``checkpoint_dir``. With a trigger ``interval`` such as ``"1 minute"`` it runs
until stopped; without one it processes all available data and terminates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offerlens.session import session_defaults
from offerlens.workspace import is_local_mode

BatchHandler = Callable[[DataFrame], object]

_POLL_SECONDS = 5

# State grows with the input, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query with the streaming defaults. The query copies the session config at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each partition has a state store that commits on every batch; 200 are too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with session_defaults(spark, defaults):
        return triggered_writer.option("checkpointLocation", checkpoint_dir).start()


def start_update_stream(
    df: DataFrame,
    batch_handler: BatchHandler,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``batch_handler``."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: batch_handler(batch)
    )
    return _start_query(df.sparkSession, writer, checkpoint_dir, interval)


def start_append_stream(
    df: DataFrame,
    location: str,
    partition_col: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table at ``location``, partitioned by ``partition_col``."""
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(partition_col)
        .option("path", location)
    )
    return _start_query(df.sparkSession, writer, checkpoint_dir, interval)


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and stop it if the wait is interrupted."""
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            pass
    finally:
        query.stop()
