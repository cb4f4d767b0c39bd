"""Copying the shop's tables out of its live relational database.

Each table is read with Spark's JDBC source. Tables with a numeric key are
read as parallel key ranges: one small MIN/MAX query fixes the bounds, and
`numPartitions` range queries then run on the executors at once, so a large
table is never pulled through one connection. Columns are renamed to the lower
snake case of the declared schemas, cast to the declared types, and written as
Parquet under the output folder in the layout `Shop` reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.schemas import REVOKED_TOKENS, SHOP_SCHEMAS

# Table names in the shop database, by our table name.
DATABASE_TABLES = {
    "users": "Users",
    "customer_profiles": "Customer_profiles",
    "sale_headers": "Sales",
    "publishers": "Publishers",
    "books": "Books",
    "shopping_cart": "Shopping_Cart",
    "sale_items": "Sale_Items",
    "authors": "Authors",
    "book_authors": "Book_Authors",
    "publisher_orders": "Orders_From_Publisher",
    "revoked_tokens": "blacklisted_tokens",
}

# Numeric keys that split a table into parallel range reads.
RANGE_KEYS = {
    "users": "user_id",
    "customer_profiles": "user_id",
    "sale_headers": "sale_id",
    "publishers": "publisher_id",
    "sale_items": "sale_id",
    "authors": "author_id",
    "publisher_orders": "order_id",
    "shopping_cart": "user_id",
    "book_authors": "author_id",
    "revoked_tokens": "id",
}


def read_table(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
               partitions: int = 64) -> DataFrame:
    """One shop table from the database, typed as declared (the password column is not read)."""
    props = dict(properties or {})
    source = DATABASE_TABLES[name]
    schema = REVOKED_TOKENS if name == "revoked_tokens" else SHOP_SCHEMAS[name]
    key = RANGE_KEYS.get(name)
    if key is None:
        df = spark.read.jdbc(url, source, properties=props)
    else:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}) b",
                                 properties=props).first()
        lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
        if lo is None:
            df = spark.read.jdbc(url, source, properties=props)
        else:
            df = spark.read.jdbc(url, source, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                                 numPartitions=max(1, min(partitions, int(hi) - int(lo) + 1)), properties=props)
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


def import_shop_database(spark: SparkSession, url: str, out: str, properties: dict[str, str] | None = None,
                         tables: list[str] | None = None, partitions: int = 64) -> DataFrame:
    """Copy the shop's tables into `{out}/{name}.parquet`; returns one row per table with its row count."""
    counts = []
    for name in tables or list(DATABASE_TABLES):
        path = f"{out.rstrip('/')}/{name}.parquet"
        read_table(spark, url, name, properties, partitions).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
