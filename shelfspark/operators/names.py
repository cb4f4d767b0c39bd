"""Publishers and authors recorded more than once under one name, merged into the oldest record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.sources.tables import Shop


def name_key(name: str) -> Column:
    """The name as far as it matters: lower case, without outer and with single inner white space; NULL when blank."""
    key = F.trim(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", " "))
    return F.when(key != "", key)


def same_names(table: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(old_id, kept_id) for every record whose name a record with a lower id carries."""
    keyed = table.select(F.col(id_col).alias("old_id"), name_key(name_col).alias("_key")).where("_key IS NOT NULL")
    kept = keyed.groupBy("_key").agg(F.min("old_id").alias("kept_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return keyed.join(kept, "_key").where("old_id <> kept_id").select("old_id", "kept_id")


def _point_to_kept(table: DataFrame, id_col: str, merged: DataFrame) -> DataFrame:
    """The table with `id_col` naming the kept record wherever it named a merged one."""
    moved = table.join(merged.withColumnRenamed("old_id", id_col), id_col, "left")
    return moved.withColumn(id_col, F.coalesce("kept_id", id_col)).select(table.columns)


def merge_duplicate_names(shop: Shop) -> dict[str, DataFrame]:
    """The merges of publishers and authors, and the four tables after them.

    'outcomes' has a row (table_name, old_id, kept_id) per record merged away. A kept
    publisher without an address or telephone takes that of the lowest merged id that has one.
    """
    publishers = same_names(shop.publishers, "publisher_id", "name")
    authors = same_names(shop.authors, "author_id", "author_name")
    outcomes = publishers.select(F.lit("publishers").alias("table_name"), "*").union(
        authors.select(F.lit("authors").alias("table_name"), "*"))

    old = publishers.withColumnRenamed("old_id", "publisher_id")
    spare = shop.publishers.join(old, "publisher_id").groupBy(F.col("kept_id").alias("publisher_id")).agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("publisher_id"))).alias(f"_{c}") for c in ("address", "telephone")])
    kept = shop.publishers.join(old, "publisher_id", "left_anti").join(spare, "publisher_id", "left").select(
        "publisher_id", "name", *[F.coalesce(c, f"_{c}").alias(c) for c in ("address", "telephone")])
    return {"outcomes": outcomes, "publishers": kept,
            "authors": shop.authors.join(authors.withColumnRenamed("old_id", "author_id"), "author_id", "left_anti"),
            "books": _point_to_kept(shop.books, "publisher_id", publishers),
            "book_authors": _point_to_kept(shop.book_authors, "author_id", authors).distinct()}


MERGED_NAMES_SQL = r"""
WITH n AS (
  SELECT 'publishers' AS table_name, publisher_id AS id, name FROM publishers
  UNION ALL SELECT 'authors', author_id, author_name FROM authors),
k AS (SELECT table_name, id, trim(regexp_replace(lower(name), '[\s\x{85}\p{Z}]+', ' ', 'g')) AS key FROM n),
m AS (SELECT *, min(id) OVER (PARTITION BY table_name, key) AS kept_id FROM k WHERE key <> '')
SELECT table_name, id AS old_id, kept_id FROM m WHERE id <> kept_id
"""
