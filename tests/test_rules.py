"""Hand-made cases for the shop's rules, on small tables built by the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from shelfspark.functions.ordering import max_before, number_rows
from shelfspark.operators import access, reports
from shelfspark.testing import make_shop

TS = dt.datetime(2025, 6, 10, 12, 0, 0)


def _books(*rows):
    keys = ["isbn", "title", "publisher_id", "publication_year", "selling_price", "category",
            "quantity_in_stock", "threshold"]
    return [dict(zip(keys, r)) for r in rows]


def catalog_shop(spark):
    # Two author ids share one name; one book has no author and a NULL stock.
    return make_shop(
        spark,
        authors=[(1, "Ann Lee"), (2, "Bo Chan"), (3, "Ann Lee")],
        publishers=[(1, "North", None, None)],
        books=_books(("B1", "Optics", 1, 2001, Decimal("10.00"), "Art", 12, 5),
                     ("B2", "Fleet Maps", 1, 2002, Decimal("11.00"), "Art", 0, 5),
                     ("B3", "100% Clay", 1, None, Decimal("12.00"), "Art", None, 5),
                     ("B4", "Rome", 1, 2004, Decimal("13.00"), "Art", 3, 5)),
        book_authors=[("B1", 1), ("B1", 2), ("B2", 2), ("B4", 1), ("B4", 3), ("B4", 3)],
    )


def test_months_back_clamps_to_month_end(spark):
    # as_of 2025-05-31 minus three months is 2025-02-28; the sale a second before is out.
    shop = make_shop(
        spark,
        users=[(7, "ann", "Ann", None, "a@x.io", "CUSTOMER")],
        sale_headers=[(1, dt.datetime(2025, 2, 27, 23, 59, 59), Decimal("5.00"), 7, None, None, None),
                      (2, dt.datetime(2025, 2, 28, 0, 0, 0), Decimal("6.00"), 7, None, None, None),
                      (3, dt.datetime(2025, 6, 2, 0, 0, 0), Decimal("7.00"), 7, None, None, None)])
    row = reports.top_customers(shop, as_of="2025-05-31").collect()[0]
    assert (row.total_orders, row.total_spent, row.full_name) == (2, Decimal("13.00"), "Ann null")


def test_replenishment_defaults(spark):
    shop = make_shop(spark, books=_books(("B1", "T", 1, None, Decimal("1.00"), "Art", 1, 1)))
    row = reports.replenishment_summary(shop).collect()[0]
    assert (row.total_orders, row.total_quantity_ordered, row.confirmed_orders, row.pending_orders) == (0, 0, None, None)


def _request(seq, method, path, body=None, user=5, role="CUSTOMER", token="tk1", exp=None, ts=TS, sig=True,
             ctype="application/json"):
    auth = None if token is None else f"Bearer {token}"
    return (seq, ts, method, path, None, ctype, body, auth, user, role, exp, sig)


def test_revocation_precedes_expiry(spark):
    # Tokens below are made up for the test.
    exp = int(dt.datetime(2025, 6, 10, 13, 0).replace(tzinfo=dt.timezone.utc).timestamp())
    reqs = [_request(1, "GET", "/api/customer/cart", token="t1", exp=exp),
            _request(2, "POST", "/api/customer/logout", token="t1", exp=exp),
            _request(3, "GET", "/api/customer/cart", token="t1", exp=exp, ts=dt.datetime(2025, 6, 10, 14, 0)),
            _request(4, "GET", "/api/customer/cart", token="t2", exp=exp, ts=dt.datetime(2025, 6, 10, 14, 0)),
            _request(5, "GET", "/api/admin/orders/pending", token="t3", exp=exp),
            _request(6, "GET", "/api/customer/cart", token=None),
            _request(7, "GET", "/api/books/global-search", token=None),
            (8, TS, "GET", "/api/customer/cart", None, None, None, "bearer t4", 5, "CUSTOMER", exp, True),
            _request(9, "GET", "/api/customer/cart", token="t5", sig=False)]
    got = {r.seq: r.status for r in access.audit_access(make_shop(spark, api_requests=reqs)).collect()}
    assert got == {1: "OK", 2: "OK", 3: "REVOKED", 4: "EXPIRED", 5: "WRONG_ROLE", 6: "NO_TOKEN", 8: "NO_TOKEN",
                   9: "INVALID"}


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(7)
    rows = number_rows(df, [F.col("k").desc()], "n").collect()
    assert sorted((r.n, r.k) for r in rows) == [(i + 1, 4999 - i) for i in range(5000)]


def test_max_before_matches_prefix_max(spark):
    import random

    rng = random.Random(3)
    values = [(i * 3, rng.randint(0, 1000)) for i in range(3000)]
    df = spark.createDataFrame(values, "seq long, v long")
    got = {r.seq: r.m for r in max_before(df, "seq", "v", "m", rows_per_block=250).collect()}
    best = None
    for seq, v in values:
        assert got[seq] == best
        best = v if best is None else max(best, v)


def test_delete_users_keeps_referenced_accounts(spark):
    from shelfspark.operators import integrity

    shop = make_shop(
        spark,
        users=[(7, "a", None, None, None, "CUSTOMER"), (14, "b", None, None, None, "CUSTOMER"),
               (28, "c", None, None, None, "CUSTOMER")],
        customer_profiles=[(7, "+1 555 000 0000", "x"), (7, "+1 555 000 0000", "x"), (14, "+1 555 111 1111", "y")],
        sale_headers=[(1, TS, Decimal("1.00"), 14, None, None, None)],
        shopping_cart=[(28, "X", 1)])
    ids = spark.createDataFrame([(7,), (14,), (21,), (28,), (7,)], "user_id long")
    outcomes, users, profiles = integrity.delete_users(shop, ids)
    assert {r.user_id: r.status for r in outcomes.collect()} == {7: "OK", 14: "REFERENCED", 21: "NOT_FOUND",
                                                                 28: "REFERENCED"}
    assert sorted(r.user_id for r in users.collect()) == [14, 28]
    assert [r.user_id for r in profiles.collect()] == [14]
