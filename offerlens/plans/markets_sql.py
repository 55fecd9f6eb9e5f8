"""DuckDB SQL equivalents of the ``markets`` jobs."""

from offerlens.plans.shared_sql import PRICED_OFFERS, DISTINCT_PRICED_OFFERS, key

_LATEST_FETCH = """
latest AS (
    SELECT * FROM priced
    QUALIFY rank() OVER (PARTITION BY search_query ORDER BY fetched_at DESC, response_id DESC) = 1)"""

SEARCH_PRICE_SUMMARY = f"""
WITH {PRICED_OFFERS}
SELECT search_query, count(*) AS offer_count, count(DISTINCT platform) AS platform_count, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS mean_price, median(price) AS median_price,
       min(platform) FILTER (price = lo) AS cheapest_platform,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT *, min(price) OVER (PARTITION BY search_query) AS lo FROM priced) GROUP BY ALL
"""

TOP_SAVINGS = f"""
WITH {PRICED_OFFERS}, {_LATEST_FETCH},
cheapest AS (
    SELECT search_query, product_name, platform, link, price, max(price) OVER search AS max_price,
           round(max_price - price) AS savings, fetched_at
    FROM latest WINDOW search AS (PARTITION BY search_query) QUALIFY row_number() OVER (search ORDER BY price, pos) = 1)
SELECT (row_number() OVER (ORDER BY savings DESC, search_query))::INT AS savings_rank, *
FROM cheapest QUALIFY savings_rank <= 100
"""

OUTDATED_BEST_DEALS = f"""
WITH {PRICED_OFFERS}, {_LATEST_FETCH},
best AS (
    SELECT search_query, platform, price AS best_price, fetched_at AS best_seen_at FROM priced
    QUALIFY row_number() OVER (PARTITION BY search_query, platform ORDER BY price, fetched_at DESC) = 1),
compared AS (
    SELECT best.*, min(latest.price) FILTER (latest.platform IS NOT DISTINCT FROM best.platform) AS current_price,
           max(latest.fetched_at) AS latest_at
    FROM best JOIN latest ON best.search_query = latest.search_query GROUP BY ALL)
SELECT * EXCLUDE (latest_at), if(current_price IS NULL, 'gone', 'dearer') AS status,
       (latest_at::DATE - best_seen_at::DATE)::INT AS age_days
FROM compared WHERE current_price IS DISTINCT FROM best_price
"""

PRICE_OUTLIERS = f"""
WITH {DISTINCT_PRICED_OFFERS}
SELECT response_id, pos, search_query, product_name, platform, price, median(price) OVER search AS median_price,
       count(*) OVER search AS search_offers, price / median_price AS price_ratio,
       CASE WHEN price * 2 < median_price THEN 'low' WHEN price > median_price * 2 THEN 'high' END AS side,
       price IN (min(price) OVER search, max(price) OVER search) AS sets_range
FROM priced WINDOW search AS (PARTITION BY search_query) QUALIFY side IS NOT NULL
"""

ROBUST_PRICE_RANGE = f"""
WITH RECURSIVE {DISTINCT_PRICED_OFFERS},
trimmed AS (
    SELECT search_query, count(*) AS offer_count, list(price) AS kept, 0 AS rounds FROM priced GROUP BY search_query
    UNION ALL
    SELECT search_query, offer_count, inside, rounds + 1 FROM (
        SELECT *, list_filter(kept, lambda p: p BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS inside
        FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                     list_aggregate(kept, 'quantile_cont', 0.75) AS q3 FROM trimmed))
    WHERE rounds < 10 AND len(inside) < len(kept))
SELECT search_query, offer_count, len(kept) AS kept_offers, rounds,
       list_min(kept) AS low_price, list_max(kept) AS high_price
FROM trimmed QUALIFY rounds = max(rounds) OVER (PARTITION BY search_query)
"""

VALUE_FRONTIER = f"""
WITH {DISTINCT_PRICED_OFFERS},
points AS (
    SELECT search_query, price, rating, count(*) AS offer_count, min(platform) AS platform, max(reviews) AS max_reviews
    FROM priced WHERE rating > 0 AND rating <= 5 GROUP BY ALL)
SELECT * FROM points p WHERE NOT EXISTS (
    SELECT 1 FROM points other
    WHERE other.search_query = p.search_query AND other.price <= p.price AND other.rating >= p.rating
      AND (other.price < p.price OR other.rating > p.rating))
"""

DAILY_SEARCH_PRICES = f"""
WITH {PRICED_OFFERS},
fetched AS (SELECT search_query, fetched_at, response_id, min(price) AS price FROM priced GROUP BY ALL),
candles AS (
    SELECT search_query, fetched_at::DATE AS price_date, count(*) AS fetches,
           first(price ORDER BY fetched_at, response_id) AS open_price,
           last(price ORDER BY fetched_at, response_id) AS close_price,
           min(price) AS low_price, max(price) AS high_price
    FROM fetched GROUP BY ALL)
SELECT *, lag(price_date) OVER days AS previous_date, lag(close_price) OVER days AS previous_close
FROM candles WINDOW days AS (PARTITION BY search_query ORDER BY price_date)
"""

OFFERS_AGAINST_CATALOG = f"""
WITH {DISTINCT_PRICED_OFFERS},
listed AS (
    SELECT {key('product_name')} AS query_key, min(base_price) AS base_price
    FROM product_catalog WHERE base_price > 0 GROUP BY ALL),
banded AS (
    SELECT *, price < base_price * 0.75::DOUBLE AS is_under, price > base_price * 1.15::DOUBLE AS is_over
    FROM priced JOIN listed ON {key('search_query')} = query_key)
SELECT query_key, platform, base_price, count(*) AS offer_count, count(*) FILTER (is_under) AS under_band,
       count(*) FILTER (is_over) AS over_band, min(price) FILTER (NOT is_under AND NOT is_over) AS best_price,
       best_price / base_price AS price_ratio
FROM banded GROUP BY query_key, platform, base_price
"""

OFFERS_AGAINST_DAILY_PRICES = f"""
WITH {DISTINCT_PRICED_OFFERS},
tracked AS (
    SELECT {key('product_name')} AS query_key, platform, price_date, min(price) AS price
    FROM daily_prices WHERE isfinite(price) AND price > 0 GROUP BY ALL),
matched AS (
    SELECT o.*, t.price_date, t.price AS day_price, o.fetched_at::DATE - t.price_date BETWEEN 0 AND 7 AS recent
    FROM priced o JOIN tracked t ON {key('o.search_query')} = t.query_key AND o.platform = t.platform)
SELECT response_id, pos, platform, price, max(price_date) FILTER (recent) AS tracked_date,
       arg_max(day_price, price_date) FILTER (recent) AS tracked_price, price / tracked_price AS price_ratio
FROM matched GROUP BY response_id, pos, platform, price
"""

LISTING_PRICE_PERIODS = f"""
WITH {PRICED_OFFERS},
moments AS (SELECT link, fetched_at, min(price) AS price FROM priced WHERE link NOT IN ('', '#') GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY link, price ORDER BY fetched_at) AS run
    FROM moments),
periods AS (
    SELECT link, price, min(fetched_at) AS valid_from, max(fetched_at) AS last_seen, count(*) AS sightings
    FROM runs GROUP BY link, price, run)
SELECT link, valid_from, lead(valid_from) OVER listing AS valid_to, last_seen, price,
       lag(price) OVER listing AS previous_price, sightings
FROM periods WINDOW listing AS (PARTITION BY link ORDER BY valid_from)
"""

LISTING_CHURN = """
WITH sightings AS (
    SELECT search_query, fetched_at, response_id, link, min(price) FILTER (isfinite(price) AND price > 0) AS price,
           dense_rank() OVER (PARTITION BY search_query ORDER BY fetched_at, response_id) AS n
    FROM offers GROUP BY search_query, fetched_at, response_id, link),
fetched AS (
    SELECT s.search_query, s.fetched_at, s.response_id, s.n, count(*) FILTER (s.link NOT IN ('', '#')) AS listings,
           count(b.link) AS kept, count(*) FILTER (s.price < b.price) AS cheaper,
           count(*) FILTER (s.price > b.price) AS dearer
    FROM sightings s LEFT JOIN (SELECT * FROM sightings WHERE link NOT IN ('', '#')) b
      ON b.search_query = s.search_query AND b.link = s.link AND b.n = s.n - 1
    GROUP BY ALL)
SELECT search_query, fetched_at, response_id, lag(response_id) OVER search AS previous_response_id,
       listings - kept AS added, lag(listings) OVER search - kept AS removed, kept, cheaper, dearer
FROM fetched WINDOW search AS (PARTITION BY search_query ORDER BY n) QUALIFY n > 1
"""
