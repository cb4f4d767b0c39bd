"""Streaming jobs run once over a table folder: each processes every file available and stops.

The table's files are the stream's input. Outputs, state and the streaming checkpoint
lie under `out`. A second run with the same folder continues where the first one stopped
and reads only files that arrived since. Without `out`, a run starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.session import job_output_dir
from shelfspark.sources.tables import Shop
from shelfspark.streaming import jobs as streaming


def _dirs(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    base = (out or job_output_dir(spark, name)).rstrip("/")
    return f"{base}/out", f"{base}/checkpoint"


def stream_reorders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target, ckpt = _dirs(spark, "stream_reorders", out)
    shop = Shop(spark, root)
    return streaming.stream_reorders(spark, shop.path("stock_movements"), shop, target, ckpt)


def stream_carts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target, ckpt = _dirs(spark, "stream_carts", out)
    shop = Shop(spark, root)
    return streaming.stream_carts(spark, shop.path("api_requests"), shop, target, ckpt)


def stream_checkout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target, ckpt = _dirs(spark, "stream_checkout", out)
    shop = Shop(spark, root)
    return streaming.stream_checkout(spark, shop.path("api_requests"), shop, target, ckpt)


def stream_access_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target, ckpt = _dirs(spark, "stream_access_audit", out)
    shop = Shop(spark, root)
    return streaming.stream_access_audit(spark, shop.path("api_requests"), shop, target, ckpt)


def stream_parse_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target, ckpt = _dirs(spark, "stream_parse_requests", out)
    return streaming.stream_parse_requests(spark, Shop(spark, root).path("api_requests"), target, ckpt)


def stream_daily_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target, ckpt = _dirs(spark, "stream_daily_sales", out)
    return streaming.stream_daily_sales(spark, Shop(spark, root).path("sale_headers"), target, ckpt)
