"""Streaming deduplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Keep the first row for each value of the numeric column ``id_col``, however late its duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that holds its state, so a producer stuck
    in a retry loop would overload one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[id_col].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_col])
