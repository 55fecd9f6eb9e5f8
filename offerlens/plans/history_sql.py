"""DuckDB SQL equivalents of the ``history`` jobs."""

from offerlens.plans.shared_sql import (
    ITEMS,
    KEYED_OFFERS,
    INGESTED_OFFERS,
    REFRESHED_HISTORY,
    RESPONSES,
    retained,
)

_REASON = "CASE WHEN kind = 'no_results' THEN coalesce(answer ->> 'error', 'unknown') END AS reason"

INGEST_RESPONSES = f"WITH {INGESTED_OFFERS} SELECT * FROM landed"

REJECTED_RESPONSES = f"""
WITH {RESPONSES}
SELECT response_id, search_query, fetched_at, kind, {_REASON}, deliveries
FROM responses WHERE kind <> 'usable'
"""

SCAN_RESPONSES = f"""
WITH {RESPONSES}
SELECT response_id, request_id, search_query, fetched_at, kind, {_REASON}, len(items)::INT AS item_count FROM responses
"""

EXPLODE_ITEMS = f"""
WITH {ITEMS}
SELECT response_id, pos, search_query, fetched_at, item ->> 'title' AS title, item ->> 'source' AS source,
       item ->> 'price' AS price_label, price, if(pos >= 15, 'cut', if(price IS NULL, 'unpriced', 'offer')) AS fate
FROM items
"""

CLEAN_PRICES = f"""
WITH {ITEMS}
SELECT regexp_replace(item ->> 'price', '[0-9][0-9,]*', '9', 'g') AS form, count(*) AS items,
       count(price) AS readable, max(fetched_at) AS last_seen
FROM items GROUP BY ALL
"""

INGEST_FUNNEL = f"""
WITH {ITEMS},
counted AS (
    SELECT response_id, count(*) AS n, count(*) FILTER (pos >= 15) AS cut,
           count(*) FILTER (pos < 15 AND price IS NULL) AS unpriced,
           count(price) FILTER (pos < 15) AS kept, count(*) FILTER (pos < 15 AND price < 0) AS negative
    FROM items GROUP BY ALL)
SELECT fetched_at::DATE AS fetch_date, sum(deliveries)::BIGINT AS deliveries, count(*) AS responses,
       count(*) FILTER (kind <> 'usable') AS unusable,
       count(*) FILTER (kind = 'usable' AND coalesce(kept, 0) = 0) AS empty_responses,
       coalesce(sum(n), 0)::BIGINT AS item_count, coalesce(sum(cut), 0)::BIGINT AS cut_items,
       coalesce(sum(unpriced), 0)::BIGINT AS unpriced_items, coalesce(sum(kept), 0)::BIGINT AS offer_count,
       coalesce(sum(negative), 0)::BIGINT AS negative_offers
FROM responses LEFT JOIN counted USING (response_id) GROUP BY ALL
"""

REFRESH_OFFER_HISTORY = f"""
WITH {REFRESHED_HISTORY} SELECT query_key, response_id, pos, platform, price, fetched_at, is_new FROM refreshed
"""

RETAIN_LATEST = f"""
WITH {KEYED_OFFERS}
SELECT query_key, recency::INT AS recency, response_id, pos, search_query, platform, price, fetched_at, evicted
FROM ({retained('keyed')})
JOIN (SELECT query_key, greatest(count(*) - 50, 0) AS evicted FROM keyed GROUP BY ALL) USING (query_key)
"""

DEDUPE_OFFERS = """
SELECT response_id, pos, search_query, platform, product_name, link, price, fetched_at,
       max(fetched_at) OVER same AS last_seen, count(*) OVER same AS copies
FROM offers
WINDOW same AS (PARTITION BY search_query, platform, product_name, link, price, fetched_at::DATE)
QUALIFY row_number() OVER (same ORDER BY fetched_at, response_id, pos) = 1
"""

PREVIEW_OFFERS = """
SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY pos))::INT AS preview_rank, pos,
       search_query, product_name, platform, price, link, count(*) OVER (PARTITION BY response_id) AS accepted_offers
FROM (SELECT DISTINCT * FROM offers WHERE isfinite(price) AND price <> 0)
QUALIFY preview_rank <= 2
"""

QUERY_KEY_COLLISIONS = f"""
WITH {KEYED_OFFERS},
kept AS (SELECT search_query, count(*) AS n, bool_or(recency = 1) AS owns FROM ({retained('keyed')}) GROUP BY ALL),
spelt AS (
    SELECT search_query, query_key, count(*) AS offer_count,
           min(price) FILTER (isfinite(price) AND price > 0) AS min_price
    FROM keyed GROUP BY ALL)
SELECT search_query, query_key, count(*) OVER (PARTITION BY query_key) AS spellings, offer_count,
       coalesce(n, 0) AS retained, coalesce(owns, false) AS owns_document, min_price
FROM spelt LEFT JOIN kept USING (search_query) QUALIFY spellings > 1
"""

OFFER_QUALITY_REPORT = """
SELECT platform, count(*) AS row_count, count(*) - count(DISTINCT (response_id, pos)) AS surplus_copies,
       count(*) FILTER (price IS NULL) AS null_prices, count(*) FILTER (NOT isfinite(price)) AS nonfinite_prices,
       count(*) FILTER (isfinite(price) AND price <= 0) AS nonpositive_prices,
       count(*) FILTER (coalesce(product_name, '') = '') AS no_title,
       count(*) FILTER (coalesce(rating, 0) = 0) AS unrated,
       count(*) FILTER (isnan(rating) OR rating < 0 OR rating > 5) AS bad_ratings,
       count(*) FILTER (coalesce(link, '') IN ('', '#')) AS no_link,
       count(*) FILTER (starts_with(link, 'https://search.example/?q=')) AS fallback_links,
       count(*) FILTER (offer_date IS DISTINCT FROM fetched_at::DATE) AS bad_dates,
       count(*) FILTER (isfinite(price) AND price > 0) / count(*) AS usable_share
FROM offers GROUP BY ALL
"""
