"""DuckDB reference queries for the jobs in ``deals``."""

from offerlens.plans.shared_sql import (
    KEYED_OFFERS,
    PRICED_OFFERS,
    REFRESHED_HISTORY,
    REQUESTS,
    DISPLAY_COLUMNS,
    label,
    retained,
    score,
    verdict,
    winners,
)

BEST_DEALS = f"SELECT {DISPLAY_COLUMNS}, coalesce(offer_date::VARCHAR, '') AS offer_date FROM ({winners('offers')})"

REFRESHED_BEST_DEALS = f"""
WITH {REFRESHED_HISTORY},
history AS (SELECT * FROM refreshed UNION ALL BY NAME SELECT * FROM keyed ANTI JOIN unseen USING (query_key))
SELECT response_id, pos, coalesce(is_new, false) AS is_new, {DISPLAY_COLUMNS},
       coalesce(offer_date::VARCHAR, '') AS offer_date
FROM ({winners('history')})
"""

BEST_DEALS_RETAINED = f"""
WITH {KEYED_OFFERS}, kept AS ({retained('keyed')})
SELECT response_id, pos, search_query, coalesce(platform, '') AS platform, price, avg_price, max_price,
       deal_score, recommendation, savings
FROM ({winners('kept')})
"""

OFFER_COUNT = """
SELECT search_query, count(*) AS row_count, count(*) FILTER (isfinite(price) AND price > 0) AS offer_count
FROM offers GROUP BY ALL
"""

SCORE_OFFERS = f"""
WITH {PRICED_OFFERS}
SELECT * RENAME (lo AS global_min, hi AS global_max), {verdict()} FROM (
    SELECT response_id, pos, search_query, platform, price, min(price) OVER seller AS min_price,
           max(price) OVER seller AS max_price, round(avg(price) OVER seller) AS avg_price,
           min(price) OVER search AS lo, max(price) OVER search AS hi,
           rank() OVER (seller ORDER BY price) AS price_rank
    FROM priced WINDOW seller AS (PARTITION BY search_query, platform), search AS (PARTITION BY search_query))
"""

REQUESTED_BEST_DEALS = f"""
WITH {REQUESTS}
SELECT search_query, platform, price, count(*) AS tied_offers, deal_score, recommendation, savings
FROM ({winners('offers')})
WHERE search_query IN (SELECT search_query FROM requests WHERE route = 'search' AND length(search_query) >= 2)
GROUP BY ALL
"""

REPLAY_DEAL_SCORES = f"""
WITH {KEYED_OFFERS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY query_key ORDER BY fetched_at, response_id, pos) AS n
    FROM (SELECT DISTINCT * FROM keyed)),
places AS (
    SELECT *, unnest(range(last_n - 49, last_n + 1)) AS n
    FROM (SELECT search_query, fetched_at, response_id, max(n) AS last_n FROM numbered GROUP BY ALL)),
ranges AS (
    SELECT f.search_query, f.fetched_at, f.response_id,
           min(o.price) FILTER (o.response_id = f.response_id AND o.fetched_at = f.fetched_at) AS price,
           count(*) AS window_offers, min(o.price) AS global_min, max(o.price) AS global_max
    FROM places f JOIN numbered o USING (search_query, n)
    WHERE isfinite(o.price) AND o.price > 0 GROUP BY ALL)
SELECT *, {score('price', 'global_min', 'global_max')} AS deal_score, {label()} AS recommendation
FROM ranges WHERE price IS NOT NULL
"""
