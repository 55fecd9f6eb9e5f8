"""Mix sources to target weights with Sainte-Lague apportionment, using only built-in functions.

1. Allocate the token budget to sources by weight, capped by the maximum number of epochs per source.
2. Divide the budget into fixed-size blocks. Assign each successive block to the source with the highest quotient
   target / (2 * allocated blocks + 1), and split that sequence evenly across shards. Every shard gets an integer
   quota per source, and rounding errors don't accumulate across shards.
3. Use the seed to shuffle each source's documents into a circular token sequence, split it into blocks, and pick
   a random starting block. Sampling consecutive blocks from there keeps documents contiguous and uses every
   token once before repeating any.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lag,
    least,
    lit,
    nanvl,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from offerlens.llm.columns import fingerprint, pack_row, word_count
from offerlens.llm.layout import deduplicate_by_key, with_offsets
from offerlens.operators.skew import join_summary
from offerlens.workspace import materialize

BLOCK_TOKENS = 64
NUM_SHARDS = 64


@dataclass(frozen=True)
class MixConfig:
    """The sampling plan for a corpus mix."""

    #: One row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``, ``row_key``.
    documents: DataFrame
    #: One row per source and shard: ``source``, ``shard``, ``first_block`` and the quota ``blocks``.
    quotas: DataFrame
    #: Token spans per shard: ``shard``, ``source``, ``doc_id``, ``first_token``, ``n_tokens``, ordered by ``position``.
    spans: DataFrame


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name, which may be null. Unlisted sources are excluded from the mix."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def mix_sources(
    docs_df: DataFrame,
    weight: Column,
    *,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
    n_shards: int = NUM_SHARDS,
    seed: int = 0,
) -> MixConfig:
    """Plan a mix of ``budget`` times the corpus size, sampling each token at most ``max_epochs`` times.

    ``weight`` is evaluated on one row per ``source`` with its ``source_size``; see ``weights_by_source``, or pass
    ``F.pow("source_size", 0.7)`` for temperature sampling. ``size`` is a document's token count and defaults to its
    word count. A source's sampled token count is within about one block of its target. Only the per-source table
    is ever processed in a single task, and the plan doesn't depend on partitioning.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled, nor are sources
    without a positive weight. A long document spans multiple blocks and may be split at a quota boundary. Quotient
    ties go to the source that sorts first. Every row counts as a separate document, including duplicates and rows
    with null ids. Other columns are ignored. Empty input returns an empty mix.
    """
    if budget < 0 or max_epochs <= 0 or block_tokens < 1 or n_shards < 1:
        raise ValueError(
            "The budget can't be negative, and epochs, block size and shards must be positive."
        )
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    sizes_df = materialize(
        docs_df.select("doc_id", "source", size.alias("size"), _row_key()), "mix_sizes"
    )
    sources_df = materialize(
        _with_targets(sizes_df, weight, budget, max_epochs), "mix_sources"
    )
    quotas_df = materialize(
        allocate_block_quotas(sources_df, block_tokens, n_shards), "mix_quotas"
    )

    hashed_df = join_summary(sizes_df, sources_df, ["source"]).withColumn(
        "draw", xxhash64(lit(seed), "row_key")
    )
    offsets_df = with_offsets(
        hashed_df,
        "source",
        col("source_rows"),
        col("size"),
        ["draw", "row_key", "size"],
    )
    n_source_blocks = greatest(ceil(col("source_size") / block_tokens), lit(1))
    start_offset = pmod(xxhash64(lit(seed), "source"), n_source_blocks) * block_tokens
    shifted_df = materialize(
        offsets_df.withColumn("offset", col("offset") - start_offset).drop("draw"),
        "mix_ring",
    )

    ranges_df = join_summary(
        quotas_df.filter(col("blocks") > 0), sources_df, ["source"]
    )
    spans_df = _join_document_spans(
        shifted_df, ranges_df, block_tokens, n_shards, max_epochs
    )
    sampled_tokens_df = spans_df.groupBy("row_key", "offset").agg(
        F.sum("n_tokens").alias("taken")
    )
    doc_stats_df = shifted_df.join(
        sampled_tokens_df, ["row_key", "offset"], "left"
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "row_key",
    )
    return MixConfig(doc_stats_df, quotas_df, spans_df.drop("row_key", "offset"))


def mix_documents(docs_df: DataFrame, mix: MixConfig) -> DataFrame:
    """Return each row of ``docs_df``, with all its columns, as many times as ``mix`` samples it.

    Texts are never truncated. Up to two documents per source are split by the sample boundaries, and each counts if
    at least half of it is sampled. Rows with the same id, source and text are treated as interchangeable.
    """
    copy_counts_df = (
        mix.documents.filter(col("taken") > 0)
        .groupBy("row_key")
        .agg(F.sum(F.round(col("taken") / col("size"))).cast("int").alias("copies"))
    )
    # The join key types must match exactly, or an implicit cast causes the texts to be reshuffled after the join.
    keyed_df = docs_df.select(
        pack_row(),
        _row_key().cast(copy_counts_df.schema["row_key"].dataType).alias("row_key"),
    )
    deduped_df = deduplicate_by_key(keyed_df.join(copy_counts_df, "row_key"), "row_key")
    return deduped_df.select("row", explode(array_repeat(lit(True), "copies"))).select(
        "row.*"
    )


def allocate_block_quotas(
    sources_df: DataFrame, block_tokens: int, n_shards: int
) -> DataFrame:
    """Compute each shard's quota (``blocks``) and offset (``first_block``) per source with a positive ``target``.

    The h blocks up to the end of a shard (``house``) are apportioned as seats. Among m sources, one with share p
    gets at least p * (h - m / 2) - 1 / 2 and at most p * (h + m / 2) + 1 / 2 of them, so only the few quotients
    between these bounds are ranked, regardless of the number of blocks.
    """
    global_window = Window.partitionBy()
    total_target = F.sum(col("target").cast("decimal(38, 6)")).over(global_window)
    shares_df = sources_df.filter(col("target") > 0).select(
        "source",
        "target",
        (col("target") / total_target).alias("share"),
        F.round(total_target / block_tokens).cast("long").alias("all_blocks"),
        (count("*").over(global_window) / 2).alias("leeway"),
    )
    candidates_df = (
        shares_df.withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1))))
        .repartition("shard")
        .withColumn("house", expr(f"all_blocks * (shard + 1) div {n_shards}"))
        .withColumn("sure", expr("greatest(floor(share * (house - leeway) - 0.5), 0)"))
        .withColumn(
            "seat",
            explode(expr("sequence(sure, ceil(share * (house + leeway) + 0.5))")),
        )
    )
    shard_window = Window.partitionBy("shard")
    rank_window = shard_window.orderBy(
        desc(col("target") / (2 * col("seat") + 1)), asc_nulls_last("source")
    )
    remaining_blocks = col("house") - F.sum(
        when(col("seat") == col("sure"), col("sure"))
    ).over(shard_window)
    cumulative_df = (
        candidates_df.withColumn(
            "won", row_number().over(rank_window) <= remaining_blocks
        )
        .groupBy("source", "shard")
        .agg((F.min("sure") + count_if("won")).alias("seats"))
    )
    first_block = lag("seats", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return cumulative_df.select(
        "source",
        "shard",
        first_block.alias("first_block"),
        (col("seats") - first_block).alias("blocks"),
    )


def _row_key() -> Column:
    return fingerprint("doc_id", isnull("source"), "source", "text").alias("row_key")


def _with_targets(
    sizes_df: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common level, capped at its limit.

    Sources saturate in ascending order of limit / weight. Each source yields a candidate level by assuming that all
    earlier sources are saturated. The maximum is the level that iterative redistribution would converge to.
    """
    sources_df = (
        sizes_df.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("source_rows"))
        .withColumn(
            "weight", greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
        )
        .withColumn(
            "limit",
            when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(
                0.0
            ),
        )
    )
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(try_divide("limit", "weight"), "source")
    allocated = zeroifnull(
        F.sum("limit").over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = Window.orderBy(desc(try_divide("limit", "weight")), desc("source"))
    level = try_divide(
        F.sum("source_size").over(global_window) * float(budget) - allocated,
        F.sum("weight").over(desc_window),
    )
    target = least("limit", col("weight") * F.max("level").over(global_window))
    return sources_df.withColumn("level", level).select(
        "source", "source_size", "source_rows", target.alias("target")
    )


def _join_document_spans(
    offsets_df: DataFrame,
    ranges_df: DataFrame,
    block_tokens: int,
    n_shards: int,
    max_epochs: float,
) -> DataFrame:
    """Intersect the documents' token ranges, repeated for each epoch, with the shards' block ranges.

    This is a binned range join. Both sides are assigned to bins (``cell``) about as long as a shard's range, and
    each overlap is emitted only from the bin in which it starts.
    """
    bin_size = ceil(col("target") / n_shards) + block_tokens

    def assign_bins(df: DataFrame, begin: str, end: str) -> DataFrame:
        bins = expr(
            f"sequence(greatest({begin}, 0) div cell_tokens, ({end} - 1) div cell_tokens)"
        )
        non_empty_df = df.filter(col(end) > greatest(begin, lit(0)))
        return non_empty_df.withColumn("cell_tokens", bin_size).withColumn(
            "cell", explode(bins)
        )

    doc_epochs_df = (
        offsets_df.withColumn(
            "lap", explode(sequence(lit(0), lit(math.ceil(max_epochs))))
        )
        .withColumn("doc_begin", col("offset") + col("lap") * col("source_size"))
        .withColumn("doc_end", col("doc_begin") + col("size"))
    )
    token_limit = floor(col("source_size") * float(max_epochs))
    ranges_df = ranges_df.withColumns(
        {
            "run_begin": col("first_block") * block_tokens,
            "run_end": least(
                (col("first_block") + col("blocks")) * block_tokens, token_limit
            ),
        }
    )
    range_bins_df = assign_bins(ranges_df, "run_begin", "run_end").select(
        "source", "cell", "shard", "run_begin", "run_end"
    )
    return (
        join_summary(
            assign_bins(doc_epochs_df, "doc_begin", "doc_end"),
            materialize(range_bins_df, "mix_runs"),
            ["source", "cell"],
        )
        .withColumn("position", greatest("doc_begin", "run_begin"))
        .withColumn("n_tokens", least("doc_end", "run_end") - col("position"))
        .filter((col("n_tokens") > 0) & expr("position div cell_tokens = cell"))
        .withColumn("first_token", col("position") - col("doc_begin"))
        .select(
            "shard",
            "source",
            "position",
            "doc_id",
            "first_token",
            "n_tokens",
            "row_key",
            "offset",
        )
    )
