"""DuckDB reference queries for the jobs in ``demand``."""

from offerlens.plans.shared_sql import LOWEST_DAILY_PRICES, REQUESTS, RESPONSES, key

VALIDATE_QUERIES = f"""
WITH {REQUESTS}
SELECT request_id, search_query, coalesce(length(search_query) >= 2, false) AS is_valid, query_key,
       replace(query_key, '_', ' ') AS display_query
FROM requests
"""

TRENDING_SEARCHES = f"""
WITH {REQUESTS},
weeks AS (
    SELECT query_key, count(*) FILTER (requested_at::DATE BETWEEN '2024-04-08' AND '2024-04-14') AS recent_requests,
           count(*) FILTER (requested_at::DATE BETWEEN '2024-04-01' AND '2024-04-07') AS earlier_requests,
           recent_requests - earlier_requests AS gain, recent_requests / nullif(earlier_requests, 0) AS growth
    FROM requests WHERE length(query_key) >= 2 GROUP BY query_key)
SELECT (row_number() OVER (ORDER BY gain DESC, query_key))::INT AS trend_rank, *
FROM weeks WHERE gain > 0 QUALIFY trend_rank <= 100
"""

APPROX_TOP_SEARCHES = f"""
WITH {REQUESTS}
SELECT query_key, count(*) AS estimated_requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM requests WHERE length(query_key) >= 2 GROUP BY query_key
QUALIFY estimated_requests * 500 >= total_requests
"""

UNTRACKED_DEMAND = f"""
WITH {REQUESTS}, {LOWEST_DAILY_PRICES}
SELECT query_key, count(*) AS requests, query_key IN (SELECT {key('product_name')} FROM product_catalog) AS in_catalog
FROM requests WHERE length(query_key) >= 2 AND query_key NOT IN (SELECT {key('product_name')} FROM days)
GROUP BY query_key
"""

REDUNDANT_FETCHES = f"""
WITH {RESPONSES},
ordered AS (
    SELECT {key('search_query')} AS query_key, kind, fetched_at,
           max(fetched_at) FILTER (kind = 'usable') OVER (
               PARTITION BY query_key ORDER BY fetched_at, response_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_usable
    FROM responses)
SELECT query_key, count(*) AS fetches, count(*) FILTER (kind = 'usable') AS usable_fetches,
       count(*) FILTER (fetched_at <= last_usable + INTERVAL 60 MINUTE) AS redundant_count,
       redundant_count / fetches AS redundant_share
FROM ordered GROUP BY query_key
"""
