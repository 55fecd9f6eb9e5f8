"""Spelling suggestions that match unknown searches to known searches at edit distance 1.

To avoid pairwise string comparisons, both sides generate edit patterns and are joined on the pattern hash.
A space serves as the single-character wildcard because query keys never contain one. Each key produces
several patterns per character, so pattern rows store a numeric ID instead of the key's text.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    desc,
    explode,
    left,
    lit,
    monotonically_increasing_id,
    reverse,
    sequence,
    substr,
    xxhash64,
)

from offerlens.operators.deals import priced
from offerlens.operators.history import with_query_key
from offerlens.operators.requests import count_valid_requests
from offerlens.workspace import materialize

# Target number of query key characters per task. Each character produces up to four patterns.
_CHARACTERS_PER_TASK = 500_000


def _generate_edit_patterns(
    keys: DataFrame, id_col: str, edits: list[tuple[int, Column]], num_partitions: int
) -> DataFrame:
    """Return ``id_col`` and a hashed ``pattern`` per key, position and (characters to delete, replacement) edit."""
    position = col("place")
    patterns = (
        xxhash64(
            concat(
                left("query_key", position),
                replacement,
                substr("query_key", position + delete_count + 1),
            )
        )
        for delete_count, replacement in edits
    )
    key_positions = keys.repartition(num_partitions, id_col).withColumn(
        "place", explode(sequence(lit(0), F.length("query_key")))
    )
    return key_positions.select(id_col, explode(array(*patterns)).alias("pattern"))


def _filter_by_similar_length(keys: DataFrame, other_keys: DataFrame) -> DataFrame:
    """Keep keys whose length is within 1 of any key in ``other_keys``, as required for a single-edit match.

    Strings totalling n characters have at most sqrt(2n) distinct lengths, so the lengths are safe to broadcast.
    """
    length = F.length("query_key")
    lengths = other_keys.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    return keys.join(broadcast(lengths), length == col("length"), "left_semi")


def _estimate_task_count(known: DataFrame, unknown: DataFrame) -> int:
    """Estimate the task count for the exploded patterns, since Spark would size tasks by the much smaller keys."""
    keys = known.select("query_key").union(unknown.select("query_key"))
    total_chars = keys.agg(F.sum(F.length("query_key"))).first()[0] or 0
    return max(
        keys.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_chars / _CHARACTERS_PER_TASK),
    )


def suggest_searches(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """For each requested key without priced offers, suggest the key one edit away with the most priced offers.

    An edit is a single-character substitution, insertion or deletion, or a transposition of adjacent
    characters. Keys without a match are omitted.
    """
    query_counts = with_query_key(priced(offers).groupBy("search_query").count())
    key_counts = query_counts.groupBy("query_key").agg(F.sum("count").alias("offers"))
    ranked = key_counts.orderBy(desc("offers"), "query_key").withColumn(
        "rank", monotonically_increasing_id()
    )
    known = materialize(ranked, "known-keys")
    unmatched = _filter_by_similar_length(
        count_valid_requests(requests).join(known, "query_key", "left_anti"), known
    )
    unknown = materialize(
        unmatched.withColumn("number", monotonically_increasing_id()), "unknown-keys"
    )
    num_partitions = _estimate_task_count(known, unknown)

    empty, wildcard = lit(""), lit(" ")
    transposed = reverse(substr("query_key", col("place") + 1, lit(2)))
    candidates = _filter_by_similar_length(known, unknown)
    candidate_patterns = (
        _generate_edit_patterns(candidates, "rank", [(1, wildcard)], num_partitions)
        .unionByName(candidates.select("rank", xxhash64("query_key").alias("pattern")))
        .repartition(num_partitions, "pattern")
        .groupBy("pattern")
        .agg(F.min("rank").alias("rank"))
    )
    suggestions = known.select("rank", "query_key", "offers").toDF(
        "rank", "suggested_key", "suggested_offers"
    )
    return (
        _generate_edit_patterns(
            unknown,
            "number",
            [(1, wildcard), (0, wildcard), (1, empty), (2, transposed)],
            num_partitions,
        )
        .repartition(num_partitions, "pattern")
        .join(candidate_patterns.hint("merge"), "pattern")
        .groupBy("number")
        .agg(F.min("rank").alias("rank"))
        .join(unknown, "number")
        .join(suggestions, "rank")
        .select("query_key", "requests", "suggested_key", "suggested_offers")
    )
