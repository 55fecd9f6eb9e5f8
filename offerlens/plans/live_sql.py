"""DuckDB SQL equivalents of the ``live`` jobs once all available input has been processed."""

from offerlens.plans.shared_sql import (
    INGESTED_OFFERS,
    NEWEST_FIRST,
    PRICED_OFFERS,
    REQUESTS,
    RESPONSES,
    key,
    retained,
    winners,
)

_REQUEST_COUNTS = (
    "count(*) AS requests, count(*) FILTER (route = 'search') AS search_route_requests"
)

REFRESH_STREAM = f"""
WITH {INGESTED_OFFERS},
keyed AS (SELECT *, {key('search_query')} AS query_key FROM landed),
owned AS (SELECT * FROM ({retained('keyed')}) WHERE search_query = spelling)
SELECT response_id, pos, query_key, search_query, platform, price, deal_score, recommendation, savings,
       count(*) OVER (PARTITION BY query_key) AS total_listings
FROM ({winners('owned')})
"""

STREAM_INGEST_OFFERS = f"""
WITH {INGESTED_OFFERS}
SELECT offer_date, platform, count(*) AS offer_count, count(DISTINCT response_id) AS responses,
       min(price) AS min_price, max(price) AS max_price
FROM landed GROUP BY ALL
"""

STREAM_FETCH_HEALTH = f"""
WITH {RESPONSES}
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (kind = 'no_body') AS no_body, count(*) FILTER (kind = 'undecodable') AS undecodable,
       count(*) FILTER (kind = 'no_results') AS no_results, count(*) FILTER (kind = 'usable') AS usable,
       count(*) FILTER (kind <> 'usable') / count(*) AS failure_share
FROM responses GROUP BY ALL
"""

STREAM_NEW_LOW_ALERTS = f"""
WITH {PRICED_OFFERS},
moments AS (
    SELECT * FROM priced
    QUALIFY row_number() OVER (PARTITION BY search_query, fetched_at ORDER BY price, response_id, pos) = 1)
SELECT search_query, fetched_at, price,
       min(price) OVER (PARTITION BY search_query ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS previous_low,
       response_id, pos, platform
FROM moments QUALIFY price < previous_low
"""

STREAM_LATEST_LISTINGS = f"""
WITH {PRICED_OFFERS}
SELECT link, product_name, platform, price, response_id, fetched_at AS last_seen,
       min(fetched_at) OVER listing AS first_seen, min(price) OVER listing AS low_price
FROM priced WHERE link NOT IN ('', '#') WINDOW listing AS (PARTITION BY link)
QUALIFY row_number() OVER (listing ORDER BY {NEWEST_FIRST}) = 1
"""

STREAM_SEARCH_DEMAND = f"""
WITH {REQUESTS}
SELECT time_bucket(INTERVAL 15 MINUTE, requested_at) - to_minutes(15 * quarters_back) AS window_start, query_key,
       window_start + INTERVAL 60 MINUTE AS window_end, {_REQUEST_COUNTS}
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM requests WHERE length(query_key) >= 2) GROUP BY ALL
"""

STREAM_SEARCH_BURSTS = f"""
WITH {REQUESTS},
spaced AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY query_key ORDER BY requested_at) + INTERVAL 30 MINUTE
                  AS opens
    FROM requests WHERE length(query_key) >= 2)
SELECT query_key, min(requested_at) AS first_at, max(requested_at) AS last_at, {_REQUEST_COUNTS}
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY query_key ORDER BY requested_at) AS burst FROM spaced)
GROUP BY query_key, burst
"""

STREAM_CACHE_HIT_RATE = f"""
WITH {REQUESTS}
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS lookups, count(saved_at) AS hits,
       count(saved_at) / count(*) AS hit_rate, min(saved_at) AS oldest_saved_at
FROM requests LEFT JOIN stored_documents USING (query_key) WHERE route = 'cached' GROUP BY ALL
"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {REQUESTS}, {RESPONSES}
SELECT q.request_id, CASE WHEN kind IS NULL THEN 'timed_out' WHEN kind = 'usable' THEN 'answered' ELSE 'failed' END
           AS outcome,
       response_id, epoch_us(fetched_at) - epoch_us(requested_at) AS latency_us
FROM requests q LEFT JOIN responses r
  ON r.request_id = q.request_id AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 15 SECOND
WHERE route = 'search' AND length(q.search_query) >= 2
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY fetched_at, response_id) = 1
"""
