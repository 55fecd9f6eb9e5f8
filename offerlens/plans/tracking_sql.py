"""DuckDB SQL equivalents of the ``tracking`` jobs."""

from offerlens.plans.shared_sql import LOWEST_DAILY_PRICES, label, score

_SERIES_WINDOW = "series AS (PARTITION BY product_name, platform ORDER BY price_date)"


def _lookback_window(start_days: int, end_days: int = 0) -> str:
    return f"(series RANGE BETWEEN INTERVAL {start_days} DAY PRECEDING AND INTERVAL {end_days} DAY PRECEDING)"


def _lookahead_window(end_days: int) -> str:
    return f"(series RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL {end_days} DAY FOLLOWING)"


MERGE_PRICE_SERIES = """
WITH known AS (
    SELECT product_name, platform, price_date, min(price) FILTER (isfinite(price) AND price > 0) AS old_price,
           count(*) AS n
    FROM daily_prices GROUP BY ALL),
updates AS (
    SELECT product_name, platform, entry.price_date AS price_date, entry.price AS new_price, series_id
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM price_series)
    WHERE entry.price_date IS NOT NULL AND isfinite(entry.price) AND entry.price > 0
    QUALIFY row_number() OVER (
        PARTITION BY product_name, platform, entry.price_date ORDER BY series_id DESC, place DESC) = 1)
SELECT product_name, platform, price_date, coalesce(new_price, old_price) AS price, old_price, series_id,
       CASE WHEN series_id IS NULL THEN 'kept' WHEN n IS NULL THEN 'inserted'
            WHEN new_price = old_price THEN 'confirmed' ELSE 'updated' END AS change_type
FROM known FULL JOIN updates USING (product_name, platform, price_date)
"""

CATALOG_GRID = """
WITH grid AS (
    SELECT product_name, platform, DATE '2024-04-01' - days_ago::INT AS price_date
    FROM (SELECT DISTINCT product_name FROM product_catalog), platforms, range(1, 91) spine(days_ago))
SELECT product_name, platform, price_date, count(seen.price_date) AS observations,
       coalesce(bool_or(isfinite(price) AND price > 0), false) AS has_price
FROM grid LEFT JOIN daily_prices seen USING (product_name, platform, price_date) GROUP BY ALL
"""

CLAMP_PRICES = """
SELECT product_name, platform, price_date, price, base_price,
       CASE WHEN comparable THEN round_even(least(greatest(price, lo), hi), 0) END AS clamped_price,
       CASE WHEN comparable THEN if(price < lo, 'low', if(price > hi, 'high', 'none')) END AS capped_at
FROM (SELECT *, base_price * 0.75::DOUBLE AS lo, base_price * 1.15::DOUBLE AS hi,
             isfinite(price) AND base_price > 0 AS comparable
      FROM daily_prices)
"""

FILL_PRICE_GAPS = f"""
WITH {LOWEST_DAILY_PRICES},
calendar AS (
    SELECT product_name, platform,
           unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY product_name, platform)
SELECT c.product_name, c.platform, c.day AS price_date, price, d.price_date AS observed_date,
       (c.day - d.price_date)::INT AS age_days, c.day > d.price_date AS is_filled
FROM calendar c ASOF JOIN days d
  ON c.product_name = d.product_name AND c.platform = d.platform AND c.day >= d.price_date
"""

ROLLING_PRICE_STATS = f"""
WITH {LOWEST_DAILY_PRICES}
SELECT *, avg(price) OVER {_lookback_window(6)} AS mean_7d, avg(price) OVER {_lookback_window(29)} AS mean_30d,
       min(price) OVER {_lookback_window(29)} AS low_30d, max(price) OVER {_lookback_window(29)} AS high_30d,
       count(*) OVER {_lookback_window(29)} AS days_30d,
       coalesce(price < min(price) OVER {_lookback_window(29, 1)}, false) AS is_new_low
FROM days WINDOW {_SERIES_WINDOW}
"""

BUY_TIMING = f"""
WITH {LOWEST_DAILY_PRICES},
spans AS (
    SELECT product_name, platform, max(price_date) AS price_date, arg_max(price, price_date) AS price,
           list(price) AS prices
    FROM days WHERE price_date BETWEEN '2024-01-02' AND '2024-03-31' GROUP BY ALL)
SELECT * EXCLUDE (prices), list_min(prices) AS low_price, list_max(prices) AS high_price, len(prices) AS priced_days,
       len(list_filter(prices, lambda p: p < price)) AS cheaper_days,
       {score('price', 'low_price', 'high_price')} AS deal_score, {label()} AS recommendation
FROM spans
"""

BACKTEST_BUY_TIMING = f"""
WITH {LOWEST_DAILY_PRICES},
outlooks AS (
    SELECT *, min(price) OVER {_lookback_window(89)} AS lo, max(price) OVER {_lookback_window(89)} AS hi,
           min(price) OVER {_lookahead_window(14)} AS later, {score()} AS deal_score
    FROM days WINDOW {_SERIES_WINDOW})
SELECT platform, {label()} AS recommendation, count(*) AS cases, count(*) FILTER (later < price) AS cheaper_later,
       avg(later / price) AS mean_later_ratio
FROM outlooks WHERE later IS NOT NULL AND price_date + 14 <= (SELECT max(price_date) FROM daily_prices) GROUP BY ALL
"""

WEEKDAY_PRICES = f"""
WITH {LOWEST_DAILY_PRICES},
dated AS (SELECT *, yearweek(price_date) AS week FROM days),
whole_weeks AS (
    SELECT product_name, platform, week, geomean(price) AS usual, min(price) AS lowest
    FROM dated GROUP BY ALL HAVING count(*) = 7)
SELECT platform, isodow(price_date)::INT AS weekday, count(*) AS weeks, geomean(price / usual) AS price_level,
       count(*) FILTER (price = lowest) / count(*) AS lowest_share
FROM dated JOIN whole_weeks USING (product_name, platform, week) GROUP BY ALL
"""

SALE_EVENTS = f"""
WITH days AS (
    SELECT product_name, platform, price_date, min(price) FILTER (isfinite(price) AND price > 0) AS price,
           min(base_price) FILTER (base_price > 0) AS base
    FROM daily_prices GROUP BY ALL),
on_sale AS (
    SELECT *, price_date - (row_number() OVER series)::INT AS sale FROM days
    WHERE price * 10 <= base * 9 WINDOW {_SERIES_WINDOW})
SELECT product_name, platform, min(price_date) AS start_date, max(price_date) AS end_date, count(*)::INT AS sale_days,
       min(price) AS low_price, first(price_date ORDER BY price, price_date) AS low_date,
       first(price / base ORDER BY price, price_date) AS low_ratio
FROM on_sale GROUP BY product_name, platform, sale
"""

STOCKOUT_SPELLS = f"""
WITH days AS (SELECT product_name, platform, price_date, bool_or(in_stock) AS in_stock FROM daily_prices GROUP BY ALL),
ahead AS (
    SELECT *, min(price_date) FILTER (in_stock) OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                  AS back_date
    FROM days WINDOW {_SERIES_WINDOW})
SELECT product_name, platform, min(price_date) AS start_date, max(price_date) AS end_date, count(*) AS out_days,
       back_date, (back_date - start_date)::INT AS days_until_back
FROM ahead WHERE NOT in_stock GROUP BY product_name, platform, back_date
"""

CHEAPEST_PLATFORM_DAILY = """
WITH days AS (
    SELECT product_name, platform, price_date, min(price) AS price
    FROM daily_prices WHERE in_stock AND isfinite(price) AND price > 0 GROUP BY ALL),
leaders AS (
    SELECT product_name, price_date, first(platform ORDER BY price, platform) AS platform, min(price) AS price,
           list(price ORDER BY price)[2] AS runner_up_price, max(price) - min(price) AS savings,
           count(*) AS platform_count
    FROM days GROUP BY ALL)
SELECT *, platform <> lag(platform) OVER (PARTITION BY product_name ORDER BY price_date) AS lead_changed FROM leaders
"""

CATEGORY_PRICE_INDEX = """
WITH days AS (
    SELECT category, product_name, platform, price_date, min(price) AS price
    FROM daily_prices WHERE isfinite(price) AND price > 0 GROUP BY ALL),
links AS (
    SELECT d.category, d.price_date, count(*) AS series_count, count(b.price) AS matched_count,
           coalesce(geomean(d.price / b.price), 1) AS daily_ratio
    FROM days d LEFT JOIN days b
      ON b.category IS NOT DISTINCT FROM d.category AND b.product_name = d.product_name
     AND b.platform = d.platform AND b.price_date = d.price_date - 1
    GROUP BY ALL)
SELECT *, 100 * product(daily_ratio) OVER (PARTITION BY category ORDER BY price_date) AS price_index FROM links
"""

PRICE_VOLATILITY = f"""
WITH {LOWEST_DAILY_PRICES},
steps AS (
    SELECT *, lag(price) OVER series AS old_price, price / max(price) OVER series AS of_peak FROM days WINDOW {_SERIES_WINDOW})
SELECT product_name, platform, count(*) AS priced_days, count(*) FILTER (price < old_price) AS cuts,
       count(*) FILTER (price > old_price) AS rises, stddev_samp(ln(price / old_price)) AS volatility,
       min(of_peak) AS deepest_ratio, first(price_date ORDER BY of_peak, price_date) AS deepest_date
FROM steps GROUP BY ALL
"""

PRICE_CUT_FOLLOWERS = f"""
WITH {LOWEST_DAILY_PRICES},
marked AS (SELECT *, price < min(price) OVER {_lookback_window(1, 1)} AS is_cut FROM days WINDOW {_SERIES_WINDOW}),
ahead AS (
    SELECT *, min(price_date) FILTER (is_cut) OVER {_lookahead_window(3)} - price_date AS lag_days
    FROM marked WINDOW {_SERIES_WINDOW})
SELECT l.platform AS leader, f.platform AS follower, count(*) AS cuts, count(*) FILTER (f.is_cut) AS same_day,
       count(f.lag_days) AS followed, avg(f.lag_days) AS mean_lag_days
FROM marked l JOIN ahead f USING (product_name, price_date)
WHERE l.is_cut AND l.platform <> f.platform GROUP BY ALL
"""
