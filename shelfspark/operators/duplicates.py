"""Merging accounts that share a username or an email, which the shop allows only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.groups import linked_groups
from shelfspark.functions.text import blank
from shelfspark.operators.carts import LARGEST_QUANTITY
from shelfspark.sources.tables import Shop


def merge_duplicate_accounts(shop: Shop) -> dict[str, DataFrame]:
    """Merge accounts of one role that are linked by equal usernames or emails, ignoring case, into the one with the smallest id.

    'outcomes' has old_id and kept_id of every account that goes. The other keys are the tables after it. A kept account takes missing names,
    a missing email and a missing profile from the first merged account that has one. Cart lines for one book are added up.
    Rows that name no account stay as they are.
    """
    links = None
    for column in ("username", "email"):
        keys = shop.users.where(~blank(F.trim(column))).select(
            F.col("user_id").alias("id"), F.struct("role", F.lit(column).alias("kind"), F.lower(column).alias("value")).alias("key"))
        links = keys if links is None else links.unionByName(keys)
    groups = linked_groups(links)
    merged = groups.where("id <> first").select(F.col("id").alias("old_id"), F.col("first").alias("kept_id")).checkpoint()

    def kept(table: DataFrame) -> DataFrame:
        """The table with `kept_id`, the account that its user_id stands for now."""
        return table.join(merged, table["user_id"] == merged["old_id"], "left").withColumn("kept_id", F.coalesce("kept_id", "user_id")).drop("old_id")

    def first_of(column: str) -> F.Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("user_id"))).alias(column)

    filled = kept(shop.users).groupBy(F.col("kept_id").alias("user_id")).agg(*map(first_of, ("first_name", "last_name", "email")))
    users = shop.users.drop("first_name", "last_name", "email").join(filled, "user_id").select(shop.users.columns)
    touched = merged.select("kept_id").distinct().withColumn("merged", F.lit(True))
    profiles = kept(shop.customer_profiles).join(touched, "kept_id", "left")
    fields = F.struct("phone_number", "shipping_address")
    chosen = profiles.where("merged").groupBy(F.col("kept_id").alias("user_id")).agg(F.min_by(fields, "user_id").alias("p")).select("user_id", "p.*")
    cart = kept(shop.cart()).groupBy(F.col("kept_id").alias("user_id"), "isbn").agg(
        F.least(F.sum("quantity"), F.lit(LARGEST_QUANTITY)).cast("int").alias("quantity"))
    return {"outcomes": merged, "users": users, "shopping_cart": cart,
            "customer_profiles": profiles.where("merged IS NULL").select(chosen.columns).distinct().unionByName(chosen),
            "sale_headers": kept(shop.sale_headers).withColumn("user_id", F.col("kept_id")).select(shop.sale_headers.columns)}
