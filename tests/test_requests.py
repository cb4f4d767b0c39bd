"""Request-log parsing, routes, logins, logouts and the catalog export round trip."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from shelfspark.operators import access
from shelfspark.sources.requests import parse_api_requests
from shelfspark.testing import make_shop

TS = dt.datetime(2024, 3, 1, 8, 0, 0)
EXP = int(dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc).timestamp())


def _row(seq, method, path, body=None, ctype="application/json", auth="Bearer t1", user=7, role="CUSTOMER",
         query=None):
    # Tokens and bodies are made up for the test.
    return (seq, TS, method, path, query, ctype, body, auth, user, role, EXP, True)


def test_parse_routes_and_fields(spark):
    shop = make_shop(spark, api_requests=[
        _row(1, "GET", "/api/books/isbn/9780000000001"),
        _row(2, "POST", "/api/admin/orders/55/confirm", role="ADMIN"),
        _row(3, "GET", "/api/admin/orders/pending", role="ADMIN"),
        _row(4, "POST", "/api/customer/cart/add", '{"isbn": "X", "quantity": 2, "tags": [1, 2], "n": null}'),
        _row(5, "POST", "/api/customer/register", "username=a+b&email=x%40y.z&empty=",
             ctype="application/x-www-form-urlencoded"),
        _row(6, "POST", "/api/customer/register", "username=a&username=b", ctype="application/x-www-form-urlencoded"),
        _row(7, "POST", "/api/customer/cart/add", '{"isbn": '),
        _row(8, "POST", "/api/customer/cart/add", "[1, 2]"),
        _row(9, "POST", "/api/customer/cart/add", "isbn=X", ctype="text/plain"),
        _row(10, "GET", "/api/books/category/Art"),
        _row(10, "GET", "/api/books/category/Art"),
    ])
    rows = {r.seq: r for r in parse_api_requests(shop).collect()}
    assert len(rows) == 10
    assert (rows[1].route, rows[1].path_key) == ("GET /api/books/isbn/{key}", "9780000000001")
    assert (rows[2].route, rows[2].path_key) == ("POST /api/admin/orders/{key}/confirm", "55")
    assert (rows[3].route, rows[3].path_key) == ("GET /api/admin/orders/pending", None)
    assert rows[1].body_status == "NO_BODY" and rows[1].fields is None
    assert rows[4].body_status == "OK"
    assert rows[4].fields == {"isbn": "X", "quantity": "2", "tags": "[1,2]", "n": None}
    assert rows[5].fields == {"username": "a b", "email": "x@y.z", "empty": ""}
    assert [rows[s].body_status for s in (6, 7, 8, 9)] == ["BAD_BODY"] * 4
    assert rows[10].route == "GET /api/books/category/{key}"


def test_json_is_read_strictly_and_numbers_keep_their_text(spark):
    bodies = {1: ("OK", {"a": "12.50", "b": "22.0", "c": "-0.10e2", "d": "x \" 3.0", "e": "[1,2]", "f": "true"}),
              2: ("BAD_BODY", None), 3: ("BAD_BODY", None), 4: ("BAD_BODY", None), 5: ("OK", {"a": "1"}), 6: ("OK", {})}
    texts = ['{"a": 12.50, "b":22.0,"c":-0.10e2,"d":"x \\" 3.0","e":[1, 2],"f":true}', "{'a':1}", '{"a":1} junk', '{"a":NaN}',
             ' {"a":1}\n', "{}"]
    shop = make_shop(spark, api_requests=[_row(i, "POST", "/api/customer/cart/add", text) for i, text in enumerate(texts, 1)])
    assert {r.seq: (r.body_status, r.fields) for r in parse_api_requests(shop).collect()} == bodies


def test_route_traffic_counts_refusals_only_on_protected_routes(spark):
    shop = make_shop(spark, api_requests=[
        _row(1, "GET", "/api/books/global-search", auth=None, user=None, role=None, query="query=ab"),
        _row(2, "GET", "/api/customer/cart", auth=None, user=None),
        _row(3, "GET", "/api/customer/cart"),
        _row(4, "GET", "/api/customer/cart", user=8, auth="Bearer t2")])
    rows = {r.route: r for r in access.route_traffic_daily(shop).collect()}
    assert (rows["GET /api/customer/cart"].requests, rows["GET /api/customer/cart"].callers,
            rows["GET /api/customer/cart"].refused) == (3, 2, 1)
    assert rows["GET /api/books/global-search"].refused == 0


def test_publishing_reports_twice_replaces_them(spark, sf001):
    from shelfspark.operators import reports
    from shelfspark.sources.tables import Shop

    shop = Shop(spark, sf001)
    out = tempfile.mkdtemp(prefix="reports-test-")
    first = {r.report_name: r.rows for r in reports.publish_admin_reports(shop, out).collect()}
    second = {r.report_name: r.rows for r in reports.publish_admin_reports(shop, out).collect()}
    assert first == second and first["top_books"] == 10 and first["dashboard"] == 1
    assert spark.read.parquet(f"{out}/top_books").count() == 10
