"""Streaming jobs against their batch twins, with input cut into many files and a restart midway."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from shelfspark.operators import access, reports
from shelfspark.sources.tables import Shop
from shelfspark.streaming import jobs as streaming


def _split(table_path: str, folder: str, parts: int) -> list[str]:
    """Write the table's rows, in file order, into `parts` numbered files; return their paths."""
    table = pq.read_table(table_path)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _in_order(table_path: str):
    """seqs that are not LATE: above every seq read before them in file order."""
    seqs = pq.read_table(table_path, columns=["seq"]).column("seq").to_pylist()
    kept, top = [], None
    for s in seqs:
        if top is None or s > top:
            kept.append(s)
        top = s if top is None else max(top, s)
    return kept


def _run_twice(spark, run, table_path: str, parts: int = 6):
    """Run a stream over the first half of the files, then restart it with all files present."""
    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "in")
    staging = os.path.join(work, "staging")
    os.makedirs(source)
    os.makedirs(staging)
    paths = _split(table_path, staging, parts)
    for p in paths[: parts // 2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    run(source, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    for p in paths[parts // 2:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    result = run(source, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    result.work = work
    return result


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return Shop(spark, sf001)


def test_stream_access_audit_equals_batch(spark, shop):
    path = shop.path("api_requests")
    got = _run_twice(spark, lambda src, out, ck: streaming.stream_access_audit(spark, src, shop, out, ck, 1,
                                                                                        compact_every=2), path)
    kept = spark.createDataFrame([(s,) for s in _in_order(path)], "seq long")
    twin = access.audit_access(shop.with_tables(api_requests=shop.table("api_requests").join(kept, "seq", "left_semi")))
    cols = ["seq", "user_id", "required_role", "status"]
    assert _rows(got, cols) == _rows(twin, cols)


def test_stream_daily_sales_equals_batch(spark, shop):
    got = _run_twice(spark, lambda src, out, ck: streaming.stream_daily_sales(spark, src, out, ck, 1),
                     shop.path("sale_headers"))
    cols = ["date", "total_orders", "total_sales"]
    assert _rows(got, cols) == _rows(reports.daily_sales(shop), cols)


def test_stream_parse_requests_each_seq_once(spark, shop):
    from shelfspark.sources.requests import parse_api_requests

    got = _run_twice(spark, lambda src, out, ck: streaming.stream_parse_requests(spark, src, out, ck, 1),
                     shop.path("api_requests"))
    cols = ["seq", "route", "path_key", "user_id", "body_status"]
    assert _rows(got, cols) == _rows(parse_api_requests(shop), cols)


def test_stream_audit_with_many_files_in_one_batch(spark, shop):
    """All files in one micro-batch: the LATE rule must follow file order across them."""
    path = shop.path("api_requests")
    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "in")
    os.makedirs(source)
    _split(path, source, 5)
    got = streaming.stream_access_audit(spark, source, shop, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    kept = spark.createDataFrame([(s,) for s in _in_order(path)], "seq long")
    twin = access.audit_access(shop.with_tables(api_requests=shop.table("api_requests").join(kept, "seq", "left_semi")))
    cols = ["seq", "user_id", "required_role", "status"]
    assert _rows(got, cols) == _rows(twin, cols)
