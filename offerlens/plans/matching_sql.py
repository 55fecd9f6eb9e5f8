"""DuckDB SQL equivalents of the ``matching`` jobs that produce exact results."""

from offerlens.plans.shared_sql import KEYED_OFFERS

_OVERLAPS = f"""{KEYED_OFFERS},
found AS (
    SELECT *, count(*) OVER (PARTITION BY query_key) AS listings
    FROM (SELECT DISTINCT query_key, link FROM keyed WHERE link NOT IN ('', '#'))),
overlapping AS (
    SELECT a.query_key, b.query_key AS related_key, count(*) AS shared_listings,
           count(*) / (a.listings + b.listings - count(*)) AS similarity
    FROM found a JOIN found b ON a.link = b.link AND a.query_key <> b.query_key
    GROUP BY a.query_key, b.query_key, a.listings, b.listings)"""

RELATED_SEARCHES = f"""
WITH {_OVERLAPS}
SELECT query_key,
       (row_number() OVER (PARTITION BY query_key ORDER BY similarity DESC, related_key))::INT AS related_rank,
       related_key, shared_listings, similarity
FROM overlapping QUALIFY related_rank <= 5
"""

SEARCH_CLUSTERS = f"""
WITH RECURSIVE {_OVERLAPS},
reached AS (
    SELECT DISTINCT query_key, query_key AS origin FROM keyed
    UNION
    SELECT related_key, origin FROM reached JOIN overlapping USING (query_key) WHERE origin < related_key)
SELECT query_key, min(origin) AS cluster_key, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY query_key
"""
