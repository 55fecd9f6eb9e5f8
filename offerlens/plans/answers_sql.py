"""DuckDB reference queries for the jobs in ``answers``."""

from offerlens.plans.shared_sql import (
    KEYED_OFFERS,
    REFRESHED_HISTORY,
    REQUESTS,
    STORED_DOCUMENTS,
    json_number,
    label,
    retained,
    winners,
)

ANALYZE_ONE_SEARCH = f"""
SELECT 'velmora_zentro_15' AS query_key, count(*) OVER () AS total_listings,
       rank() OVER (ORDER BY deal_score DESC) AS score_rank, response_id, pos, coalesce(platform, '') AS platform,
       price, avg_price, deal_score, recommendation, savings
FROM ({winners('offers')}) WHERE search_query = 'Velmora Zentro 15'
"""

PUBLISH_RESULT_DOCUMENTS = f"""
WITH {KEYED_OFFERS},
owned AS (SELECT * FROM ({retained('keyed')}) WHERE search_query = spelling),
fresh AS (
    SELECT query_key, search_query, count(*) AS total_listings, min(price) AS best_price, max(price) AS worst_price
    FROM ({winners('owned')}) GROUP BY ALL)
SELECT query_key,
       CASE WHEN total_listings IS NULL THEN 'kept' WHEN saved_at IS NULL THEN 'inserted' ELSE 'replaced' END
           AS change_type,
       search_query, total_listings, best_price, worst_price
FROM fresh FULL JOIN stored_documents USING (query_key)
"""

SEARCH_BATCH = f"""
WITH {REFRESHED_HISTORY}, {REQUESTS}, {STORED_DOCUMENTS},
history AS (SELECT * FROM refreshed UNION ALL BY NAME SELECT * FROM keyed ANTI JOIN unseen USING (query_key)),
fresh AS (SELECT search_query, count(*) AS n, min(price) AS best FROM ({winners('history')}) GROUP BY ALL),
kept AS (
    SELECT query_key, count(*) AS n, min({json_number('result', '$.price')}) AS best FROM stored_results GROUP BY ALL)
SELECT request_id, coalesce(r.search_query, '') AS search_query,
       CASE WHEN coalesce(length(r.search_query), 0) < 2 THEN 'too_short'
            WHEN coalesce(fresh.n, kept.n) IS NULL THEN 'no_results' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN if(fresh.n IS NULL, 'stored', 'fresh') END AS origin,
       CASE origin WHEN 'fresh' THEN fresh.n WHEN 'stored' THEN kept.n END AS total_listings,
       CASE origin WHEN 'fresh' THEN fresh.best WHEN 'stored' THEN kept.best END AS best_price
FROM requests r LEFT JOIN fresh USING (search_query) LEFT JOIN kept USING (query_key)
WHERE route = 'search'
"""

CACHED_LOOKUP = f"""
WITH {REQUESTS}, {STORED_DOCUMENTS},
readable AS (
    SELECT query_key, stored_query, trunc(total)::BIGINT AS total_listings, coalesce(len(results), 0) AS result_rows,
           results[1] ->> 'platform' AS top_platform, {json_number('results[1]', '$.price')} AS top_price
    FROM stored WHERE len(json_keys(doc)) > 0)
SELECT request_id, query_key,
       CASE WHEN saved_at IS NULL THEN 'not_cached' WHEN result_rows IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
       readable.* EXCLUDE (query_key)
FROM requests LEFT JOIN stored_documents USING (query_key) LEFT JOIN readable USING (query_key)
WHERE route = 'cached'
"""

TRACKED_QUERIES = """
SELECT query_key, replace(query_key, '_', ' ') AS product FROM stored_documents WHERE query_key <> 'all'
"""


def _text_columns(*fields: str) -> str:
    return ", ".join(f"result ->> '{field}' AS {field}" for field in fields)


def _numeric_columns(*fields: str) -> str:
    return ", ".join(
        f"{json_number('result', '$.' + field)} AS {field}" for field in fields
    )


SCAN_RESULTS = f"""
WITH {STORED_DOCUMENTS}
SELECT query_key, result_pos, stored_query, trunc(total)::BIGINT AS total_listings,
       {_text_columns('product_name', 'search_query', 'platform')},
       {_numeric_columns('price', 'avg_price', 'min_price', 'max_price', 'deal_score')},
       {_text_columns('recommendation')}, {_numeric_columns('savings', 'rating')},
       trunc({json_number('result', '$.reviews')})::BIGINT AS reviews,
       {_text_columns('thumbnail', 'link')}, result ->> 'date' AS offer_date
FROM stored_results WHERE json_type(result) = 'OBJECT'
"""

REQUESTED_RESULTS = f"""
WITH {REQUESTS},
wanted AS (
    SELECT query_key, count(*) AS requests FROM requests
    WHERE route = 'cached' OR route = 'search' AND length(query_key) >= 2 GROUP BY ALL)
SELECT query_key, result_pos, wanted.requests, results.* EXCLUDE (query_key, result_pos)
FROM ({SCAN_RESULTS}) results JOIN wanted USING (query_key)
"""

AUDIT_RESULT_DOCUMENTS = f"""
WITH {STORED_DOCUMENTS},
members AS (
    SELECT query_key, result_pos, {_numeric_columns('price', 'min_price', 'deal_score')}, {_text_columns('recommendation')}
    FROM stored_results),
compared AS (SELECT *, lag(deal_score) OVER (PARTITION BY query_key ORDER BY result_pos) AS score_before FROM members),
audited AS (
    SELECT query_key, count(result_pos) AS result_rows,
           coalesce(any_value(total) = count(result_pos), false) AS total_ok,
           count(result_pos) FILTER (deal_score > score_before) AS order_breaks,
           count(result_pos) FILTER (deal_score IS NULL OR recommendation IS DISTINCT FROM {label()}) AS wrong_labels,
           count(result_pos) FILTER (NOT coalesce(price > 0 AND price = min_price, false)) AS wrong_prices
    FROM stored LEFT JOIN compared USING (query_key) WHERE results IS NOT NULL GROUP BY query_key)
SELECT query_key, result_rows IS NOT NULL AS readable, audited.* EXCLUDE (query_key)
FROM stored_documents LEFT JOIN audited USING (query_key)
"""

REFRESH_QUEUE = f"""
WITH {REQUESTS}, {STORED_DOCUMENTS}, {KEYED_OFFERS},
wanted AS (SELECT query_key, count(*) AS requests FROM requests WHERE length(query_key) >= 2 GROUP BY ALL),
newest AS (SELECT query_key, max(fetched_at) AS newest_offer_at FROM keyed GROUP BY ALL)
SELECT query_key, requests,
       CASE WHEN saved_at IS NULL THEN 'missing' WHEN doc IS NULL THEN 'unreadable'
            WHEN saved_at < newest_offer_at THEN 'stale' END AS reason,
       saved_at, newest_offer_at, rank() OVER (ORDER BY requests DESC) AS priority
FROM wanted LEFT JOIN stored USING (query_key) LEFT JOIN newest USING (query_key)
WHERE reason IS NOT NULL
"""
