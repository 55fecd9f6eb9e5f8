"""Isolate a table's few hot keys so that the remaining keys need only one shuffle.

The ``skew`` helpers use several shuffles to avoid putting all of a key's rows in one partition. Only keys that
would overload a task need that; the rest can be repartitioned once and processed with plain window functions.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offerlens.operators.membership import flag_matching_keys
from offerlens.workspace import materialize

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
_HOT_SHARE = 1 / 8

# A task buffers its rows once per window sort order, so it gets only part of a shuffle partition.
_TASKS_PER_PARTITION = 2
_MIN_ROWS_PER_TASK = 25_000


def split_hot_keys(
    rows: DataFrame, key: str, counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into regular-key rows, repartitioned by ``key``, and hot-key rows, left unshuffled.

    Rows are counted per key eagerly, including duplicates and null keys. The maximum number of hot keys depends on
    the session's shuffle partition count, not on the table size.

    If the key is expensive to compute, pass ``counts`` grouped by its source columns, with the key added.
    Rows are then matched on those source columns.
    """
    if counts is None:
        key_sizes = rows.groupBy(key).count().withColumn("size", col("count"))
    else:
        key_sizes = counts.withColumn(
            "size", F.sum("count").over(Window.partitionBy(key))
        ).drop(key)
    key_sizes = materialize(key_sizes, "key-sizes")
    total_rows, min_key_size = (
        key_sizes.agg(F.sum("count"), F.min("size")).fillna(0).first()
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_threshold = _HOT_SHARE * total_rows / num_partitions
    if not total_rows or min_key_size > hot_threshold:
        return rows.limit(0), rows

    flagged = flag_matching_keys(
        rows,
        key_sizes.filter(col("size") > hot_threshold).drop("count", "size"),
        "_hot",
    )
    num_tasks = min(
        math.ceil(total_rows / _MIN_ROWS_PER_TASK),
        _TASKS_PER_PARTITION * num_partitions,
    )
    return flagged.filter(~col("_hot")).drop("_hot").repartition(
        num_tasks, key
    ), flagged.filter("_hot").drop("_hot")
