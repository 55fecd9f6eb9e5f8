"""Explicit schemas for every table and file format. Schema inference is never used."""

OFFERS = """
    response_id BIGINT, pos INT, product_name STRING, search_query STRING, platform STRING,
    price DOUBLE, rating DOUBLE, reviews BIGINT, thumbnail STRING, link STRING,
    offer_date DATE, fetched_at TIMESTAMP_NTZ
"""

HISTORY = f"query_key STRING, {OFFERS}"

# Long documents are paginated. ``first_pos`` is the offset of a page's first result; null or missing means 0.
DOCUMENTS = (
    "query_key STRING, saved_at TIMESTAMP_NTZ, doc_json STRING, first_pos BIGINT"
)

RESULTS = """
    product_name STRING, search_query STRING, platform STRING, price DOUBLE, avg_price DOUBLE,
    min_price DOUBLE, max_price DOUBLE, deal_score DOUBLE, recommendation STRING, savings DOUBLE,
    rating DOUBLE, reviews BIGINT, thumbnail STRING, link STRING, offer_date STRING
"""

DAILY_PRICES = """
    product_name STRING, category STRING, platform STRING, price_date DATE, price DOUBLE,
    base_price BIGINT, in_stock BOOLEAN
"""

# Schemas of the input tables in a data directory, by table name.
TABLES = {
    "offers": OFFERS,
    "search_requests": "request_id BIGINT, route STRING, q STRING, requested_at TIMESTAMP_NTZ",
    "search_responses": """
        response_id BIGINT, request_id BIGINT, search_query STRING, fetched_at TIMESTAMP_NTZ, body STRING
    """,
    "history_files": "file_name STRING, file_text STRING",
    "offer_csv_lines": "line_id BIGINT, csv_line STRING",
    "stored_documents": DOCUMENTS,
    "product_catalog": "product_name STRING, base_price BIGINT, category STRING",
    "platforms": "platform STRING",
    "daily_prices": DAILY_PRICES,
    "price_series": """
        series_id BIGINT, product_name STRING, platform STRING,
        entries ARRAY<STRUCT<price_date: DATE, price: DOUBLE, platform: STRING, in_stock: BOOLEAN>>
    """,
    "relevance_labels": "label_id BIGINT, search_query STRING, product_name STRING, relevant BOOLEAN",
}


def column_names(flat_schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order. Nested types are not supported."""
    return [column.split()[0] for column in flat_schema.split(",")]
