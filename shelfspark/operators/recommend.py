"""Books recommended to customers from what customers with similar purchases bought.

Customers are alike when they buy most from the same category. Each group of alike
customers has one ranking of all books: copies bought in the group, drawn towards the
whole shop's sales so that small groups do not follow chance. A customer is offered the
first books of the group's ranking that they have not bought.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.dates import as_date
from shelfspark.functions.ordering import number_rows
from shelfspark.schemas import CATEGORIES
from shelfspark.session import checkpoint_dir
from shelfspark.sources.tables import Shop

OTHER = "Other"


def purchases(shop: Shop, as_of: str | dt.date | None = None) -> DataFrame:
    """(user_id, isbn, copies, category) of known users and books, from sales before `as_of`."""
    headers = shop.sale_headers.where(F.col("user_id").isNotNull())
    if as_of is not None:
        headers = headers.where(F.col("sale_date") < F.lit(as_date(as_of)).cast("timestamp_ntz"))
    lines = shop.sale_lines().select("sale_id", "isbn", "quantity").join(headers.select("sale_id", "user_id"), "sale_id")
    return (lines.groupBy("user_id", "isbn").agg(F.sum("quantity").alias("copies"))
            .join(shop.books.select("isbn", "category"), "isbn").join(shop.users.select("user_id"), "user_id", "left_semi"))


def customer_groups(bought: DataFrame) -> DataFrame:
    """(user_id, group): the shop category that each customer bought most copies from."""
    category = F.initcap("category")
    known = F.when(category.isin(*CATEGORIES), category).otherwise(F.lit(OTHER))
    per_category = bought.groupBy("user_id", known.alias("group")).agg(F.sum("copies").alias("copies"))
    return per_category.groupBy("user_id").agg(F.max_by("group", F.struct("copies", "group")).alias("group"))


def group_rankings(bought: DataFrame, groups: DataFrame, books: DataFrame, pull: float) -> DataFrame:
    """(group, place, isbn): every book in every group's ranking, the first place being 1."""
    total = F.sum("copies").alias("copies")
    overall = books.select("isbn").join(bought.groupBy("isbn").agg(total), "isbn", "left")
    every = overall.select("isbn", F.coalesce("copies", F.lit(0)).alias("_all"),
                           F.explode(F.array(*map(F.lit, [*CATEGORIES, OTHER]))).alias("group"))
    own = bought.join(groups, "user_id").groupBy("group", "isbn").agg(total)
    scored = every.join(own, ["group", "isbn"], "left").select(
        "group", "isbn", (F.coalesce("copies", F.lit(0)) + pull * F.col("_all")).alias("score"))
    numbered = number_rows(scored, [F.col("group").asc(), F.col("score").desc(), F.col("isbn").asc()], "_n").checkpoint()
    before = numbered.groupBy("group").agg((F.min("_n") - 1).alias("_before"))
    return numbered.join(before, "group").select("group", (F.col("_n") - F.col("_before")).alias("place"), "isbn")


def recommend_books(shop: Shop, as_of: str | dt.date | None = None, k: int = 10, pull: float = 1.0) -> DataFrame:
    """Ranks 1 to k of books that each customer has not bought: (user_id, rank, isbn).

    Only sales before `as_of` count (default: all). Customers without purchases get no rows,
    and fewer than k only when they have bought nearly every book. `pull` is the weight of
    the whole shop's sales in a group's ranking.
    """
    checkpoint_dir(shop.spark)
    bought = purchases(shop, as_of).checkpoint()
    groups = customer_groups(bought).checkpoint()
    ranking = group_rankings(bought, groups, shop.books, pull).checkpoint()

    # A customer needs as many more places as they have bought books among them. The j-th bought
    # book counts when fewer than k places before it are still free.
    places = bought.select("user_id", "isbn").join(groups, "user_id").join(ranking, ["group", "isbn"])
    nth = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    taken = places.withColumn("_nth", nth).where(F.col("place") - F.col("_nth") < k).select("user_id", "place").checkpoint()
    wanted = groups.join(taken.groupBy("user_id").agg(F.count(F.lit(1)).alias("_taken")), "user_id", "left")
    last = F.lit(k).cast("bigint") + F.coalesce("_taken", F.lit(0))
    free = (wanted.select("user_id", "group", F.explode(F.sequence(F.lit(1).cast("bigint"), last)).alias("place"))
            .join(taken, ["user_id", "place"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return free.join(ranking, ["group", "place"]).select("user_id", rank.alias("rank"), "isbn")
