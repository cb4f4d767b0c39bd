"""Typed access to the shop's raw tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.schemas import SHOP_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


class Shop:
    """The shop's tables under `root`, read lazily with their declared schemas.

    Each table lives at `{root}/{name}.parquet` (a file or a folder of files).
    Reads carry the declared schema, so Spark never infers one, and column
    pruning and filter pushdown reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._overrides = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.schema(SHOP_SCHEMAS[name]).parquet(self.path(name))

    def revoked_tokens(self) -> DataFrame | None:
        """Tokens revoked before the request log starts (id, token, expires_at, created_at), if any."""
        return self._overrides.get("revoked_tokens")

    def with_tables(self, **tables: DataFrame) -> "Shop":
        """A view of the same shop with some tables replaced, e.g. by a job's output."""
        return Shop(self.spark, self.root, {**self._overrides, **tables})

    def __getattr__(self, name: str) -> DataFrame:
        if name in SHOP_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    # Deduplicated views used throughout: identical repeated rows count once.
    def requests(self) -> DataFrame:
        """The request log with every seq once (redelivered copies are identical)."""
        return self.table("api_requests").dropDuplicates(["seq"])

    def movements(self) -> DataFrame:
        """The stock-movement log with every seq once."""
        return self.table("stock_movements").dropDuplicates(["seq"])

    def sale_lines(self) -> DataFrame:
        """sale_items with identical repeated rows once."""
        return self.table("sale_items").dropDuplicates(["sale_id", "isbn"])

    def cart(self) -> DataFrame:
        """The shopping_cart snapshot with identical repeated rows once."""
        return self.table("shopping_cart").dropDuplicates(["user_id", "isbn"])


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when the stored file has other columns than declared, or another type.

    The month column that typed copies of sales are partitioned by is the only extra one allowed.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in SHOP_SCHEMAS[name].fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing in {path}")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(f"{name}.{field.name}: stored {stored[field.name].simpleString()}, "
                                 f"declared {field.dataType.simpleString()}")
    extra = set(stored) - set(SHOP_SCHEMAS[name].fieldNames()) - ({"sale_month"} if name == "sale_headers" else set())
    if extra:
        raise SchemaMismatch(f"{name}: undeclared columns {sorted(extra)} in {path}")


def load_shop_tables(spark: SparkSession, root: str, out: str | None = None,
                     names: list[str] | None = None) -> DataFrame:
    """Read every raw table with its declared schema, check it, and optionally write typed copies.

    Returns one row per table with its row count and distinct-row count. A file
    whose columns or types differ from the declaration fails the job before any
    row is read; values are never dropped or altered.
    """
    shop = Shop(spark, root)
    names = names or list(SHOP_SCHEMAS)
    parts = []
    for name in names:
        check_schema(spark, shop.path(name), name)
        df = shop.table(name)
        if out:
            from shelfspark.sources.writes import write_table

            target = f"{out.rstrip('/')}/{name}.parquet"
            write_table(df, target, name)
            df = spark.read.schema(SHOP_SCHEMAS[name]).parquet(target)
        counted = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
                   .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
        parts.append(counted.select(F.lit(name).alias("table_name"),
                                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                                    F.col("distinct_rows").cast("bigint").alias("distinct_rows")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
