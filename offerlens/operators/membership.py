"""Key membership tests that avoid shuffling a large table.

A semi or anti join shuffles every column of every row once the key set is too large to broadcast. These
operators instead probe a bounded-size Bloom filter of the keys, then exclude its few false positives.
The result is exact, and key comparison is null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    lit,
    octet_length,
    shiftright,
    xxhash64,
    zeroifnull,
)

from offerlens.operators.skew import join_summary
from offerlens.workspace import drop_materialized, materialize

# Key sets up to this size are broadcast directly. A key's size is estimated as its text plus per-row overhead.
_MAX_BROADCAST_BYTES = 4 * 2**20
_ROW_BYTES = 32

# Maximum number of 64-bit words in the Bloom filter; must be a power of two. Each key sets three bits in one word.
_FILTER_WORDS = 2**19


def keep_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` that match ``keys`` on all of its columns (a semi join)."""
    return flag_matching_keys(rows, keys, "_listed").filter("_listed").drop("_listed")


def drop_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the ``rows`` that match ``keys`` on all of its columns (an anti join)."""
    return (
        flag_matching_keys(rows, keys, "_listed")
        .filter(~col("_listed"))
        .drop("_listed")
    )


def flag_matching_keys(rows: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row matches ``keys`` on all of its columns.

    The key set's size is computed eagerly. If it is large, the key columns of ``rows`` are also scanned eagerly
    to find the Bloom filter's false positives. The rows are shuffled only if those are too large to broadcast too.
    """
    key_columns = keys.columns
    keys = keys.select(
        *(col(name).cast(rows.schema[name].dataType) for name in key_columns)
    ).distinct()
    estimated_bytes = (
        keys.agg(F.sum(octet_length(concat_ws("", *key_columns)) + _ROW_BYTES)).first()[
            0
        ]
        or 0
    )
    if estimated_bytes <= _MAX_BROADCAST_BYTES:
        return _with_exact_match(rows, broadcast(keys), flag_column)

    keys = materialize(keys, "keys")
    word_index, bit_mask = _bloom_word_and_mask(key_columns)
    bloom_filter = materialize(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits")),
        "key-filter",
    )
    candidate_keys = (
        _with_bloom_match(
            rows.select(key_columns), bloom_filter, key_columns, flag_column
        )
        .filter(col(flag_column))
        .select(key_columns)
        .distinct()
    )
    false_positives = materialize(
        join_summary(candidate_keys, keys, key_columns, "left_anti"),
        "key-filter-mistakes",
    )
    drop_materialized(keys)
    flagged = _with_exact_match(
        _with_bloom_match(rows, bloom_filter, key_columns, flag_column),
        false_positives,
        "_mistaken",
    )
    return flagged.withColumn(flag_column, col(flag_column) & ~col("_mistaken")).drop(
        "_mistaken"
    )


def _with_exact_match(
    rows: DataFrame, distinct_keys: DataFrame, flag_column: str
) -> DataFrame:
    joined = join_summary(
        rows,
        distinct_keys.withColumn(flag_column, lit(True)),
        distinct_keys.columns,
        "left",
    )
    return joined.withColumn(flag_column, col(flag_column).isNotNull())


def _with_bloom_match(
    rows: DataFrame,
    bloom_filter: DataFrame,
    key_columns: Sequence[str],
    flag_column: str,
) -> DataFrame:
    word_index, bit_mask = _bloom_word_and_mask(key_columns)
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return probed.withColumn(
        flag_column, zeroifnull("_bits").bitwiseAND(bit_mask) == bit_mask
    ).drop("_word", "_bits")


def _bloom_word_and_mask(key_columns: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bit mask within that word."""
    key_hash = xxhash64(*key_columns)
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    return key_hash.bitwiseAND(_FILTER_WORDS - 1), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)
