"""DuckDB reference queries for the jobs in ``files``."""

from offerlens.plans.shared_sql import (
    HISTORY_FILE_OFFERS,
    PARSED_CSV_LINES,
    DISPLAY_COLUMNS,
    winners,
)

REBUILD_MASTER_CSV = f"WITH {HISTORY_FILE_OFFERS} SELECT * FROM filed"

SCAN_OFFERS_CSV = f"WITH {PARSED_CSV_LINES} SELECT * FROM lines"

ANALYZE_MASTER_CSV = f"""
WITH {PARSED_CSV_LINES} SELECT line_id, {DISPLAY_COLUMNS}, coalesce(date_text, '') AS offer_date FROM ({winners('lines')})
"""

EXPORT_OFFERS_CSV = """
SELECT nullif(product_name, '') AS product_name, nullif(search_query, '') AS search_query,
       nullif(platform, '') AS platform, price, rating, reviews, nullif(thumbnail, '') AS thumbnail,
       nullif(link, '') AS link, offer_date, fetched_at
FROM offers
"""

UNION_OFFER_SOURCES = f"""
WITH {HISTORY_FILE_OFFERS}, {PARSED_CSV_LINES},
archived AS (
    SELECT 'history' AS origin, * FROM filed
    UNION ALL BY NAME SELECT 'csv' AS origin, * FROM lines WHERE status IN ('short', 'long', 'ok'))
SELECT 'table' AS origin, response_id, product_name, search_query, platform, price, link, offer_date FROM offers
UNION ALL
SELECT origin, NULL, product_name, search_query, platform, price, link,
       CASE WHEN date_text SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' THEN try_cast(date_text AS DATE) END
FROM archived
"""

EXPORT_PRICE_HISTORY = """
SELECT series_id, entry_pos, product_name, category, platform, entry.price_date AS price_date,
       entry.price AS price, base_price, entry.in_stock AS in_stock
FROM (SELECT *, unnest(entries) AS entry, (generate_subscripts(entries, 1) - 1)::INT AS entry_pos FROM price_series)
JOIN (SELECT product_name, min(category) AS category, min(base_price) AS base_price FROM product_catalog GROUP BY ALL)
USING (product_name)
WHERE entry IS NOT NULL
"""
