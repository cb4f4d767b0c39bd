"""Jobs over many rows deal them out among more tasks, whatever number of shuffle partitions the session has."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfspark.functions import shares
from shelfspark.operators.analytics import books_bought_together
from shelfspark.operators.integrity import check_keys
from shelfspark.operators.reports import order_history
from shelfspark.testing import make_shop


@pytest.fixture
def shop(spark, monkeypatch):
    monkeypatch.setattr(shares, "ROWS", 100)

    day = dt.datetime(2024, 1, 1)
    return make_shop(
        spark, books=[{"isbn": f"{i:013}", "title": f"Book {i}"} for i in range(40)],
        sale_headers=[{"sale_id": i, "user_id": i % 7, "sale_date": day + dt.timedelta(hours=i * 37 % 500)} for i in range(1000)],
        sale_items=[{"sale_id": i, "isbn": f"{isbn % 40:013}", "quantity": 1} for i in range(1000) for isbn in (i, i + 1)] * 2)


def tasks(found):
    return found.select(F.spark_partition_id().alias("task")).distinct().count()


def test_order_history(shop):
    found = order_history(shop)
    assert tasks(found) > 20
    rows = [(-row.order_date.timestamp(), row.order_no, row.isbn) for row in found.collect()]
    assert len(rows) == 2000 and rows == sorted(rows)


def test_check_keys(shop):
    found = check_keys(shop)
    assert tasks(found) > 20
    rows = found.collect()
    assert len(rows) == 2000 and {(r.table_name, r.key_name, r.copies) for r in rows} == {("sale_items", "sale_id|isbn", 2)}


def test_books_bought_together(shop):
    grouped = books_bought_together(shop, min_sales=25)
    rows = {(int(r.isbn_a), int(r.isbn_b)): (r.together, r.share_a) for r in grouped.collect()}
    assert rows == {tuple(sorted((i, (i + 1) % 40))): (25, 0.5) for i in range(40)}
    assert "REPARTITION_BY_NUM" in grouped._jdf.queryExecution().toString()
