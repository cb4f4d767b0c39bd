"""Removing the personal data of customers who have not been seen for long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import as_date
from shelfspark.operators.customers import lookup_users, registrations
from shelfspark.session import checkpoint_dir
from shelfspark.sources.tables import Shop


def requests_naming_users(shop: Shop) -> DataFrame:
    """(seq, ts, user_id): every request with each user it names, by its token or as the username of a login or sign-up."""
    sign_ups = (registrations(shop).select("seq", F.lower(F.col("f")["username"]).alias("name"))
                .join(shop.users.select("user_id", F.lower("username").alias("name")), "name").select("seq", "user_id"))
    calls = shop.requests().select("seq", "ts", "claim_user_id")
    by_name = lookup_users(shop).select("seq", "user_id").unionByName(sign_ups)
    return (calls.where("claim_user_id IS NOT NULL").select("seq", "ts", F.col("claim_user_id").alias("user_id"))
            .unionByName(calls.join(by_name, "seq").select("seq", "ts", "user_id")).distinct())


def erase_inactive_customers(shop: Shop, since: str | dt.date = "2024-01-01") -> dict[str, DataFrame]:
    """Erase customers without a sale or a request that names them from midnight of `since` on.

    'outcomes' has one row per erased customer with the numbers of their sales, cart lines and requests. The other keys are the tables
    after it: users, customer_profiles and shopping_cart without their rows, api_requests without the requests that name
    them, and sale_headers, where their sales stay without the customer and the card.
    """
    checkpoint_dir(shop.spark)
    start = F.lit(as_date(since)).cast("timestamp_ntz")
    named = requests_naming_users(shop).checkpoint()
    seen = (shop.sale_headers.where(F.col("sale_date") >= start).select("user_id")
            .union(named.where(F.col("ts") >= start).select("user_id")).distinct())
    erased = shop.users.where("role = 'CUSTOMER'").select("user_id").distinct().join(seen, "user_id", "left_anti").checkpoint()

    mine = named.join(erased, "user_id", "left_semi")
    counts = [shop.sale_headers.groupBy("user_id").agg(F.count(F.lit(1)).alias("sales")),
              shop.cart().groupBy("user_id").agg(F.count(F.lit(1)).alias("cart_lines")),
              mine.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))]
    outcomes = erased
    for count in counts:
        outcomes = outcomes.join(count, "user_id", "left")
    gone = erased.withColumn("gone", F.lit(True))
    headers = shop.sale_headers.join(gone, "user_id", "left")
    blanked = {c: F.when(F.col("gone").isNull(), F.col(c)).alias(c) for c in ("user_id", "last_four_digits", "expiry_date")}
    return {"outcomes": outcomes.fillna(0, ["sales", "cart_lines", "requests"]),
            **{name: shop.table(name).join(erased, "user_id", "left_anti").select(shop.table(name).columns)
               for name in ("users", "customer_profiles", "shopping_cart")},
            "sale_headers": headers.select(*(blanked.get(c, F.col(c)) for c in shop.sale_headers.columns)),
            "api_requests": shop.api_requests.join(mine.select("seq").distinct(), "seq", "left_anti").select(shop.api_requests.columns)}
