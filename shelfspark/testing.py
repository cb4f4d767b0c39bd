"""Small shops made of rows, and helpers to compare a job's result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from pyspark.sql import DataFrame

from shelfspark.schemas import SHOP_SCHEMAS
from shelfspark.sources.tables import Shop

SHOP_TABLES = ["publishers", "authors", "books", "book_authors", "users", "customer_profiles", "sale_headers",
               "sale_items", "publisher_orders", "shopping_cart", "stock_movements", "api_requests"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB with every shop table registered as a view of its Parquet file."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01"))) if value == value.quantize(decimal.Decimal("0.01")) \
            else str(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    """A short description of how two normalised row lists differ ('' when equal)."""
    from collections import Counter

    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())
    extra = list((a - e).elements())
    if not missing and not extra:
        return ""
    return (f"{len(missing)} expected rows missing, {len(extra)} unexpected rows; "
            f"missing e.g. {missing[:limit]}; unexpected e.g. {extra[:limit]}")


def make_shop(spark, **tables) -> Shop:
    """A shop built from small in-memory rows; tables not given are empty."""
    frames = {}
    for name, schema in SHOP_SCHEMAS.items():
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) if isinstance(r, dict)
                                              else tuple(r) for r in rows], schema)
    return Shop(spark, "/nonexistent", frames)
