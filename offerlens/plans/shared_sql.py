"""DuckDB SQL fragments shared by the queries of multiple jobs.

Most uppercase constants are common table expressions (CTEs); functions return SQL expressions or subqueries.
"""

_WHITE_SPACE = r"[\t\n\x0B\f\r\x85\p{Z}]"
_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_CSV_HEADER = "product_name,search_query,platform,price,rating,reviews,thumbnail,link,date,timestamp"

NEWEST_FIRST = "fetched_at DESC, response_id DESC, pos DESC"


def normalize_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '{_WHITE_SPACE}+', ' ', 'g'), ' ')"


def key(text: str) -> str:
    return f"lower(replace({normalize_whitespace(text)}, ' ', '_'))"


def score(price: str = "price", low: str = "lo", high: str = "hi") -> str:
    """Build the deal score expression.

    Casting via VARCHAR rounds the shortest decimal representation rather than the binary floating-point value.
    """
    raw_score = f"(1 - ({price} - {low}) / ({high} - {low} + 1)) * 100"
    return f"round(({raw_score})::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE"


def label(deal_score: str = "deal_score") -> str:
    return f"""CASE WHEN {deal_score} < 40 THEN 'Overpriced' WHEN {deal_score} < 60 THEN 'Average Price'
        WHEN {deal_score} < 80 THEN 'Good Deal' ELSE 'Buy Now!' END"""


def verdict() -> str:
    """Build the ``deal_score``, ``recommendation`` and ``savings`` columns from ``price``, ``lo`` and ``hi``."""
    return f"{score()} AS deal_score, {label()} AS recommendation, round(hi - price) AS savings"


def number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def json_number(value: str, path: str) -> str:
    is_numeric = f"json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_numeric} THEN ({value} ->> '{path}')::DOUBLE END"


def json_of_type(text: str, json_type: str) -> str:
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = '{json_type}' THEN {text}::JSON END"


def json_array(value: str, field: str) -> str:
    return f"CASE WHEN json_type({value}, '$.{field}') = 'ARRAY' THEN json_extract({value}, '$.{field}[*]') END"


def winners(offers: str) -> str:
    """Build a query that selects and scores the cheapest rows per search and seller in ``offers``."""
    return f"""
        SELECT *, {verdict()} FROM (
            SELECT *, min(price) OVER seller AS min_price, max(price) OVER seller AS max_price,
                   round(avg(price) OVER seller) AS avg_price,
                   min(price) OVER search AS lo, max(price) OVER search AS hi
            FROM {offers} WHERE isfinite(price) AND price > 0
            WINDOW seller AS (PARTITION BY search_query, platform), search AS (PARTITION BY search_query))
        WHERE price = min_price"""


def retained(offers: str) -> str:
    """Build a query for the latest 50 rows per ``query_key`` in ``offers``.

    The ``spelling`` column holds the key's most recent ``search_query``.
    """
    return f"""
        SELECT *, row_number() OVER history AS recency, first_value(search_query) OVER history AS spelling
        FROM {offers} WINDOW history AS (PARTITION BY query_key ORDER BY {NEWEST_FIRST}) QUALIFY recency <= 50"""


DISPLAY_COLUMNS = """
    coalesce(product_name, '') AS product_name, coalesce(search_query, '') AS search_query,
    coalesce(platform, '') AS platform, price, avg_price, min_price, max_price, deal_score, recommendation,
    savings, coalesce(rating, 0) AS rating, coalesce(reviews, 0) AS reviews,
    coalesce(thumbnail, '') AS thumbnail, coalesce(nullif(link, ''), '#') AS link"""

KEYED_OFFERS = f"keyed AS (SELECT *, {key('search_query')} AS query_key FROM offers)"

PRICED_OFFERS = "priced AS (SELECT * FROM offers WHERE isfinite(price) AND price > 0)"

DISTINCT_PRICED_OFFERS = (
    "priced AS (SELECT DISTINCT * FROM offers WHERE isfinite(price) AND price > 0)"
)

REQUESTS = f"requests AS (SELECT DISTINCT *, {normalize_whitespace('q')} AS search_query, {key('q')} AS query_key FROM search_requests)"

RESPONSES = f"""
responses AS (
    SELECT *, {json_of_type('body', 'OBJECT')} AS answer, {json_array('answer', 'shopping_results')} AS items,
           CASE WHEN body IS NULL THEN 'no_body' WHEN answer IS NULL THEN 'undecodable'
                WHEN items IS NULL THEN 'no_results' ELSE 'usable' END AS kind
    FROM (SELECT *, count(*) AS deliveries FROM search_responses GROUP BY ALL))"""

ITEMS = f"""{RESPONSES},
items AS (
    SELECT *, nullif(try_cast(regexp_extract(
               split_part(regexp_replace(item ->> 'price', '[₹, ]', '', 'g'), '.', 1),
               '^{_WHITE_SPACE}*([+-]?[0-9]+){_WHITE_SPACE}*$', 1) AS DOUBLE), 0) AS price
    FROM (SELECT response_id, fetched_at, {normalize_whitespace('search_query')} AS search_query,
                 unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS pos
          FROM responses))"""

INGESTED_OFFERS = f"""{ITEMS},
landed AS (
    SELECT response_id, pos, substring(title, 1, 60) AS product_name, search_query,
           coalesce(item ->> 'source', 'Unknown') AS platform, price,
           coalesce({number("(item ->> 'rating')")}, 0) AS rating,
           coalesce(try_cast(trunc({number("(item ->> 'reviews')")}) AS BIGINT), 0) AS reviews,
           coalesce(item ->> 'thumbnail', '') AS thumbnail,
           coalesce(nullif(coalesce(nullif(item ->> 'product_link', ''), nullif(item ->> 'link', '')), '#'),
                    'https://search.example/?q=' || replace(
                        url_encode(title || ' ' || coalesce(item ->> 'source', '') || ' buy'), '%2F', '/')) AS link,
           fetched_at::DATE AS offer_date, fetched_at
    FROM (SELECT *, coalesce(item ->> 'title', search_query) AS title FROM items)
    WHERE pos < 15 AND price IS NOT NULL)"""

REFRESHED_HISTORY = f"""{INGESTED_OFFERS}, {KEYED_OFFERS},
unseen AS (SELECT *, {key('search_query')} AS query_key FROM landed ANTI JOIN offers USING (response_id)),
appended AS (
    SELECT *, false AS is_new FROM keyed SEMI JOIN unseen USING (query_key)
    UNION ALL BY NAME SELECT *, true AS is_new FROM unseen),
refreshed AS ({retained('appended')})"""

STORED_DOCUMENTS = f"""
stored AS (
    SELECT query_key, saved_at, {json_of_type('doc_json', 'OBJECT')} AS doc, {json_array('doc', 'results')} AS results,
           doc ->> 'query' AS stored_query, {json_number('doc', '$.total_listings')} AS total
    FROM stored_documents),
stored_results AS (
    SELECT query_key, stored_query, total, unnest(results) AS result,
           (generate_subscripts(results, 1) - 1)::INT AS result_pos
    FROM stored)"""

HISTORY_FILE_OFFERS = f"""
filed AS (
    SELECT query_key, pos, offer ->> 'product_name' AS product_name, offer ->> 'search_query' AS search_query,
           offer ->> 'platform' AS platform, {number("(offer ->> 'price')")} AS price,
           {number("(offer ->> 'rating')")} AS rating,
           try_cast(trunc({number("(offer ->> 'reviews')")}) AS BIGINT) AS reviews,
           offer ->> 'thumbnail' AS thumbnail, offer ->> 'link' AS link,
           offer ->> 'date' AS date_text, offer ->> 'timestamp' AS timestamp_text
    FROM (SELECT file_name[:-6] AS query_key, unnest(elements) AS offer,
                 (generate_subscripts(elements, 1) - 1)::INT AS pos
          FROM (SELECT file_name, json_extract({json_of_type('file_text', 'ARRAY')}, '$[*]') AS elements
                FROM history_files WHERE ends_with(file_name, '.json')))
    WHERE json_type(offer) = 'OBJECT')"""

PARSED_CSV_LINES = f"""
split_lines AS (
    SELECT line_id, regexp_extract_all(',' || csv_line, ',{_CSV_FIELD}', 1) AS raw,
           CASE WHEN csv_line = '' THEN 'blank' WHEN csv_line = '{_CSV_HEADER}' THEN 'header'
                WHEN NOT regexp_full_match(',' || csv_line, '(,{_CSV_FIELD})+') THEN 'bad_quoting'
                WHEN len(raw) < 10 THEN 'short' WHEN len(raw) > 10 THEN 'long' ELSE 'ok' END AS status,
           CASE WHEN status IN ('short', 'long', 'ok') THEN list_transform(
               raw, lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) END AS f
    FROM offer_csv_lines),
lines AS (
    SELECT line_id, status, f[1] AS product_name, f[2] AS search_query, f[3] AS platform,
           {number('f[4]')} AS price, {number('f[5]')} AS rating,
           CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN try_cast(f[6] AS BIGINT) END AS reviews,
           f[7] AS thumbnail, f[8] AS link, f[9] AS date_text, f[10] AS timestamp_text
    FROM split_lines)"""

LOWEST_DAILY_PRICES = """
days AS (
    SELECT product_name, platform, price_date, min(price) AS price
    FROM daily_prices WHERE isfinite(price) AND price > 0 GROUP BY ALL)"""
