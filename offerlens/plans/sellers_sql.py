"""DuckDB SQL equivalents of the ``sellers`` jobs that produce exact results."""

from offerlens.plans.shared_sql import PRICED_OFFERS, DISTINCT_PRICED_OFFERS, winners

_SELLER_MIN_PRICES = f"""{PRICED_OFFERS},
quotes AS (SELECT search_query, platform, min(price) AS price FROM priced WHERE platform IS NOT NULL GROUP BY ALL)"""

PLATFORM_LEADERBOARD = f"""
WITH {_SELLER_MIN_PRICES},
contests AS (
    SELECT *, min(price) OVER search AS lo, count(*) OVER (PARTITION BY search_query, price) AS tied
    FROM quotes WINDOW search AS (PARTITION BY search_query) QUALIFY count(*) OVER search > 1)
SELECT platform, count(*) AS searches, count(*) FILTER (price = lo) AS wins,
       count(*) FILTER (price = lo AND tied = 1) AS sole_wins, wins / searches AS win_rate,
       avg(price / lo) AS mean_price_ratio, rank() OVER (ORDER BY wins DESC) AS win_rank
FROM contests GROUP BY platform
"""

PLATFORM_HEAD_TO_HEAD = f"""
WITH {_SELLER_MIN_PRICES}
SELECT a.platform AS platform_a, b.platform AS platform_b, count(*) AS shared_searches,
       count(*) FILTER (a.price < b.price) AS a_cheaper, count(*) FILTER (a.price > b.price) AS b_cheaper,
       count(*) FILTER (a.price = b.price) AS ties, geomean(a.price / b.price) AS price_ratio
FROM quotes a JOIN quotes b ON a.search_query = b.search_query AND a.platform < b.platform GROUP BY ALL
"""

PLATFORM_PRICE_LEVELS = f"""
WITH RECURSIVE {DISTINCT_PRICED_OFFERS},
cells AS MATERIALIZED (
    SELECT search_query, platform, ln(median(price)) AS y FROM priced WHERE platform IS NOT NULL
    GROUP BY search_query, platform QUALIFY count(*) OVER (PARTITION BY search_query) > 1),
effects AS (
    SELECT platform, 0 AS passes, count(*) AS searches, 0::DOUBLE AS effect FROM cells GROUP BY platform
    UNION ALL
    SELECT platform, passes + 1, count(*), avg(y - search_level) FROM (
        SELECT *, avg(y - effect) OVER (PARTITION BY search_query) AS search_level
        FROM cells JOIN effects USING (platform) WHERE passes < 20)
    GROUP BY platform, passes)
SELECT platform, searches, exp(effect) AS price_level FROM effects WHERE passes = 20
"""

RECOMMENDATION_MIX = f"""
SELECT ['both', 'platform', 'recommendation', 'total'][grouping(platform, recommendation) + 1] AS grouped_by,
       platform, recommendation, count(*) AS deals, avg(deal_score) AS mean_score, sum(savings) AS total_savings
FROM (SELECT DISTINCT search_query, platform, deal_score, recommendation, savings FROM ({winners('offers')}))
GROUP BY CUBE (platform, recommendation) HAVING count(*) > 0
"""
