"""Search clustering and similarity based on shared listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from offerlens.functions.links import is_listing_link
from offerlens.operators.components import connected_components
from offerlens.operators.history import with_query_key
from offerlens.operators.skew import (
    with_running_aggregates,
    join_summary,
    top_n_per_key,
    sum_before,
)
from offerlens.workspace import materialize

# A listing returned by more searches than this is hot: its searches are pruned before pairwise matching.
HOT_LISTING_THRESHOLD = 32


def _distinct_query_links(offers: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``query_key`` and listing ``link``."""
    return (
        with_query_key(offers.filter(is_listing_link()))
        .select("query_key", "link")
        .distinct()
    )


def search_clusters(offers: DataFrame) -> DataFrame:
    """Cluster query keys into connected components over shared listings, each labeled by its smallest key."""
    query_links = materialize(_distinct_query_links(offers), "findings")
    min_key_per_link = query_links.groupBy("link").agg(F.min("query_key").alias("hub"))
    components = connected_components(
        join_summary(query_links, min_key_per_link, ["link"]).select("query_key", "hub")
    )
    cluster_members = components.toDF("query_key", "cluster_key")
    cluster_sizes = cluster_members.groupBy("cluster_key").agg(
        (count("*") + 1).alias("cluster_size")
    )

    query_keys = (
        with_query_key(offers.select("search_query").distinct())
        .select("query_key")
        .distinct()
    )
    clustered = query_keys.join(cluster_members, "query_key", "left").withColumn(
        "cluster_key", coalesce("cluster_key", "query_key")
    )
    return join_summary(clustered, cluster_sizes, ["cluster_key"], "left").fillna(
        {"cluster_size": 1}
    )


def related_searches(
    offers: DataFrame, top_n: int = 5, crowded_above: int = HOT_LISTING_THRESHOLD
) -> DataFrame:
    """Return the ``top_n`` related keys for each query key, ranked by Jaccard similarity of their listing sets.

    The result is exact but avoids a quadratic self-join on hot listings: for those, only candidate keys
    that could rank in another key's top N are matched.
    """
    query_links = _distinct_query_links(offers)
    listing_counts = query_links.groupBy("query_key").agg(count("*").alias("listings"))
    query_counts = (
        query_links.groupBy("link")
        .agg(count("*").alias("finders"))
        .filter(col("finders") > 1)
    )
    shared_links = materialize(
        join_summary(
            join_summary(query_links, query_counts, ["link"]),
            listing_counts,
            ["query_key"],
        ),
        "shared-listings",
    )

    hot_links = shared_links.filter(col("finders") > crowded_above)
    regular_links = shared_links.filter(col("finders") <= crowded_above)
    if hot_links.isEmpty():
        overlaps = _count_shared_links(shared_links, regular_links)
    else:
        candidate_links = materialize(
            _prune_hot_listing_candidates(hot_links, top_n), "contenders"
        )
        candidate_pairs = materialize(
            _count_shared_links(
                shared_links, regular_links.unionByName(candidate_links)
            ),
            "candidates",
        )
        overlaps = _add_pruned_matches(
            candidate_pairs,
            hot_links,
            hot_links.join(candidate_links, ["query_key", "link"], "left_anti"),
        )

    union_size = col("listings") + col("related_listings") - col("shared_listings")
    scored = overlaps.withColumn("similarity", col("shared_listings") / union_size)
    return top_n_per_key(
        scored,
        ["query_key"],
        [desc("similarity"), "related_key"],
        top_n,
        "related_rank",
    ).select(
        "query_key", "related_rank", "related_key", "shared_listings", "similarity"
    )


def _count_shared_links(
    query_links: DataFrame, candidate_links: DataFrame
) -> DataFrame:
    """Count the links that each key in ``query_links`` shares with each other key in ``candidate_links``."""
    related_links = candidate_links.select(
        "link",
        col("query_key").alias("related_key"),
        col("listings").alias("related_listings"),
    )
    return (
        join_summary(query_links, related_links, ["link"])
        .filter(col("query_key") != col("related_key"))
        .groupBy("query_key", "listings", "related_key", "related_listings")
        .agg(count("*").alias("shared_listings"))
    )


def _prune_hot_listing_candidates(hot_links: DataFrame, top_n: int) -> DataFrame:
    """Keep the rows of ``hot_links`` through which a key could rank in another key's ``top_n``.

    Consider the least frequent listing that two keys share: all their shared listings are at least as frequent.
    Keys that agree on this listing and on all more frequent ones therefore have the same overlap with a third
    key, and those with the fewest listings are the most similar to it. Keeping ``top_n + 1`` of them is enough;
    the extra one is needed because self-matches are excluded. Listing sets are compared by the sum of their
    64-bit hashes.
    """
    hashed = hot_links.withColumn("mark", xxhash64("link"))
    with_prefix_hash = with_running_aggregates(
        hashed,
        ["query_key"],
        [desc("finders"), "mark", "link"],
        struct(-col("finders"), shiftright("mark", 54)),
        more_crowded=sum_before(col("mark").cast("decimal(28,0)")),
    )
    candidate_links = top_n_per_key(
        with_prefix_hash,
        ["link", "more_crowded"],
        ["listings", "query_key"],
        top_n + 1,
        "place",
    )
    return candidate_links.select(hot_links.columns)


def _add_pruned_matches(
    candidate_pairs: DataFrame, hot_links: DataFrame, pruned_links: DataFrame
) -> DataFrame:
    """Add to each candidate pair's count the shared listings from which the related key was pruned."""
    pair_columns = ["query_key", "related_key"]
    related_links = pruned_links.select(col("query_key").alias("related_key"), "link")
    pruned_counts = (
        join_summary(
            candidate_pairs.select(*pair_columns), related_links, ["related_key"]
        )
        .join(hot_links, ["query_key", "link"], "left_semi")
        .groupBy(*pair_columns)
        .agg(count("*").alias("unmatched"))
    )
    return candidate_pairs.join(pruned_counts, pair_columns, "left").withColumn(
        "shared_listings", col("shared_listings") + zeroifnull("unmatched")
    )
