"""Builders for test rows and tables, with defaults for the fields a test doesn't set."""

import datetime as dt
import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlens import schemas

START = dt.datetime(2024, 3, 1, 12)


def timestamp_at(
    minutes: float = 0, seconds: float = 0, days: float = 0
) -> dt.datetime:
    return START + dt.timedelta(days=days, minutes=minutes, seconds=seconds)


def offer(response_id: int = 1, pos: int = 0, **overrides) -> dict:
    """Build an offer row. ``fetched_at`` defaults to ``response_id`` minutes after ``START``."""
    defaults = {
        "product_name": "Phone",
        "search_query": "phone",
        "platform": "Shop",
        "price": 100.0,
    }
    return {
        "response_id": response_id,
        "pos": pos,
        "fetched_at": timestamp_at(response_id),
        **defaults,
        **overrides,
    }


def make_daily_price(day: int, price: float | None, **overrides) -> dict:
    """Build a daily price row dated ``day`` days after ``START``."""
    return {
        "product_name": "Phone",
        "platform": "Shop",
        "price_date": timestamp_at(days=day).date(),
        "price": price,
        **overrides,
    }


def item(price: object = "₹100", **overrides) -> dict:
    return {"title": "Phone", "source": "Shop", "price": price, **overrides}


def response(response_id: int, items: list | None = None, **overrides) -> dict:
    body = json.dumps({"shopping_results": items})
    return {
        "response_id": response_id,
        "search_query": "phone",
        "fetched_at": timestamp_at(response_id),
        "body": body,
        **overrides,
    }


def make_request(
    request_id: int, q: str | None, route: str = "search", **overrides
) -> dict:
    return {
        "request_id": request_id,
        "q": q,
        "route": route,
        "requested_at": timestamp_at(request_id),
        **overrides,
    }


def document(query_key: str, prices: list[float], **overrides) -> dict:
    results = [{"platform": "Old Shop", "price": price} for price in prices]
    doc_json = json.dumps(
        {"query": query_key, "total_listings": len(results), "results": results}
    )
    return {
        "query_key": query_key,
        "saved_at": timestamp_at(days=-30),
        "doc_json": doc_json,
        **overrides,
    }


@cache
def _struct_type(name_or_schema: str) -> StructType:
    return StructType.fromDDL(schemas.TABLES.get(name_or_schema, name_or_schema))


def _arrow_table(name_or_schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(_struct_type(name_or_schema)))


def make_df(name_or_schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame using a named table's schema or a DDL string. Missing fields are null."""
    return SparkSession.active().createDataFrame(
        _arrow_table(name_or_schema, rows), _struct_type(name_or_schema)
    )


def write_file(path: Path, table_name: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(table_name, rows), path)
    return str(path)


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write each table as a Parquet file in ``folder`` and return the directory path."""
    for table_name, rows in tables.items():
        write_file(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def evaluate(column_fn, values: list, value_type: str = "STRING") -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(f"value {value_type}", [{"value": value} for value in values])
    return [row[0] for row in df.select(column_fn("value")).collect()]


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under ``folder``, keyed by path, for detecting changes."""
    return {
        str(path): path.read_bytes() for path in folder.rglob("*") if path.is_file()
    }
