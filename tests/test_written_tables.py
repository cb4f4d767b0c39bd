"""Jobs that change tables write them: the folders are read back and compared with the outcomes."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from shelfspark.plans import jobs, streams
from shelfspark.schemas import SHOP_SCHEMAS
from shelfspark.sources.tables import SchemaMismatch, Shop, load_shop_tables

TS = dt.datetime(2024, 5, 1, 9, 0, 0)

WRITTEN = {
    jobs.adjust_stock: ["books", "publisher_orders"], jobs.apply_logouts: ["revoked_tokens", "shopping_cart"],
    jobs.cart_add: ["shopping_cart"], jobs.cart_clear: ["shopping_cart"], jobs.cart_remove: ["shopping_cart"],
    jobs.checkout: ["sale_headers", "sale_items", "books", "publisher_orders", "shopping_cart"],
    jobs.confirm_orders: ["publisher_orders", "books"], jobs.delete_users: ["users", "customer_profiles"],
    jobs.ingest_books: ["books", "publishers", "authors", "book_authors", "quarantine"],
    jobs.merge_admin_changes: ["books", "publisher_orders", "publishers", "authors", "book_authors", "corrections",
                               "confirmations", "ingest"],
    jobs.parse_api_requests: ["requests", "quarantine"], jobs.register_customers: ["users", "customer_profiles"],
    jobs.reorders_from_ledger: ["publisher_orders"], jobs.resolve_authors: ["authors"],
    jobs.resolve_publishers: ["publishers"], jobs.update_profiles: ["users", "customer_profiles"],
}


@pytest.fixture(scope="module")
def written(spark, sf001, tmp_path_factory):
    """Run a job once and return its result, its shop and a reader of the tables that it wrote."""
    done = {}

    def run(job):
        if job not in done:
            out = str(tmp_path_factory.mktemp(job.__name__) / "out")
            done[job] = job(spark, sf001, out), lambda name: spark.read.parquet(f"{out}/{name}")
        return (*done[job], Shop(spark, sf001))

    return run


@pytest.mark.parametrize("job", WRITTEN, ids=lambda job: job.__name__)
def test_every_table_is_written(written, job):
    result, read, _ = written(job)
    assert result.count() >= 0
    for name in WRITTEN[job]:
        if name in SHOP_SCHEMAS:
            assert set(SHOP_SCHEMAS[name].fieldNames()) <= set(read(name).columns)
        assert read(name).count() >= 0


def _copies(books):
    return sum(row["quantity_in_stock"] or 0 for row in books.select("quantity_in_stock").collect())


def test_checkout_conserves_stock(written):
    outcomes, read, shop = written(jobs.checkout)
    sold = sum(row["quantity"] for row in read("sale_items").collect())
    assert sold > 0
    assert _copies(shop.books) - _copies(read("books")) == sold
    before = {row["isbn"]: row["quantity_in_stock"] for row in shop.books.collect()}
    for row in read("books").collect():
        assert row["quantity_in_stock"] == before[row["isbn"]] or row["quantity_in_stock"] >= 0
    ok = {row["sale_id"]: row["total_price"] for row in outcomes.where("status = 'OK'").collect()}
    assert ok == {row["sale_id"]: row["total_price"] for row in read("sale_headers").collect()}
    lines = {}
    for row in read("sale_items").collect():
        lines[row["sale_id"]] = lines.get(row["sale_id"], 0) + row["quantity"] * row["price"]
    assert lines == ok
    buyers = {row["user_id"] for row in outcomes.where("status = 'OK'").collect()}
    assert not buyers & {row["user_id"] for row in read("shopping_cart").collect()}


def test_confirmations_and_corrections_reach_the_tables(written):
    outcomes, read, shop = written(jobs.confirm_orders)
    confirmed = {row["order_id"]: row["confirmed_date"] for row in outcomes.where("status = 'OK'").collect()}
    known = {row["isbn"] for row in shop.books.collect()}
    orders = {row["order_id"]: row for row in read("publisher_orders").collect()}
    assert confirmed and all((orders[i]["status"], orders[i]["confirmed_date"]) == ("Confirmed", day) for i, day in confirmed.items())
    added = sum(orders[i]["quantity_ordered"] for i in confirmed if orders[i]["isbn"] in known)
    assert _copies(read("books")) - _copies(shop.books) == added

    outcomes, read, shop = written(jobs.adjust_stock)
    last = {}
    for row in sorted(outcomes.where("status = 'OK'").collect()):
        last[row["isbn"]] = row["new_quantity"]
    stock = {row["isbn"]: row["quantity_in_stock"] for row in shop.books.collect()} | last
    assert {row["isbn"]: row["quantity_in_stock"] for row in read("books").collect()} == stock
    assert read("publisher_orders").count() == outcomes.where("reorder").count()


def test_cart_tables(written):
    for job in (jobs.cart_remove, jobs.cart_clear, jobs.apply_logouts):
        result, read, shop = written(job)
        before = {tuple(row) for row in shop.cart().select("user_id", "isbn", "quantity").collect()}
        after = {tuple(row) for row in read("shopping_cart").select("user_id", "isbn", "quantity").collect()}
        assert after <= before
        if job is jobs.cart_remove:
            removed = {(row["user_id"], row["isbn"]) for row in result.where("status = 'OK'").collect()}
            assert {row[:2] for row in before - after} == {row[:2] for row in before} & removed
        if job is jobs.cart_clear:
            assert {tuple(row) for row in result.collect()} == after
            assert before - after and not {row[0] for row in before - after} & {row[0] for row in after}


def test_created_names_are_appended(written):
    for job, table, key in ((jobs.resolve_publishers, "publishers", "publisher_id"), (jobs.resolve_authors, "authors", "author_id")):
        result, read, _ = written(job)
        created = {row[key] for row in result.where("source = 'CREATED'").collect()}
        assert created == {row[key] for row in read(table).collect()}


def _admin(seq, method, path, body=None):
    # The token is made up for the test.
    return (seq, TS, method, path, None, "application/json", body, "Bearer adm", 1, "ADMIN", None, True)


def test_a_stream_reads_a_folder_by_uri_and_continues(spark, sf001, tmp_path):
    table = Shop(spark, sf001).sale_headers
    root = f"{tmp_path}/shop"
    table.where("sale_id % 2 = 0").repartition(3).write.parquet(f"{root}/sale_headers.parquet")
    first = streams.stream_daily_sales(spark, f"file://{root}", f"{tmp_path}/out")
    assert sum(row["total_orders"] for row in first.collect()) == table.where("sale_id % 2 = 0").count()
    table.where("sale_id % 2 = 1").write.mode("append").parquet(f"{root}/sale_headers.parquet")
    second = sorted(streams.stream_daily_sales(spark, f"file://{root}", f"{tmp_path}/out").collect())
    assert second == sorted(jobs.daily_sales(spark, sf001).collect())
    assert len(os.listdir(f"{tmp_path}/out/out/days")) >= 2


def test_loading_refuses_other_columns(spark, sf001, tmp_path):
    table = Shop(spark, sf001).authors
    load = lambda frame, name: (frame.write.parquet(f"{tmp_path}/{name}/authors.parquet"),
                                load_shop_tables(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}-typed", ["authors"]).first())[1]
    good = load(table, "good")
    assert (good["rows"], good["distinct_rows"]) == (table.count(), table.distinct().count())
    assert spark.read.parquet(f"{tmp_path}/good-typed/authors.parquet").count() == good["rows"]
    for name, frame in (("extra", table.selectExpr("*", "1 AS more")), ("less", table.select("author_id")),
                        ("other", table.selectExpr("CAST(author_id AS INT)", "author_name"))):
        with pytest.raises(SchemaMismatch):
            load(frame, name)
