"""Streaming versions of the stateful jobs.

Each job reads a folder of arriving Parquet files (or one table file), keeps
its state across micro-batches, survives a stop and restart through its
checkpoint folder, and returns its final result read back from its output
folder. For input that arrives in order, every job equals its batch twin,
however the input is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from shelfspark.functions.ordering import largest_id
from shelfspark.operators import access, carts, merge, replay, stock
from shelfspark.schemas import SHOP_SCHEMAS
from shelfspark.sources import requests as request_parsing
from shelfspark.sources.tables import Shop
from shelfspark.streaming.common import BatchState, file_stream, run_to_end, split_late

BALANCE = StructType([StructField("isbn", StringType()), StructField("stock", IntegerType())])
CART_STATE = StructType(SHOP_SCHEMAS["shopping_cart"].fields + [StructField("deleted", BooleanType())])
REVOKED = StructType([StructField("token", StringType())])
ORDERS_MADE = StructType([StructField("orders", LongType())])
COUNTERS = StructType([StructField("orders", LongType()), StructField("sales", LongType())])
CHECKOUTS = StructType([StructField("seq", LongType()), StructField("user_id", LongType()), StructField("status", StringType()),
                        StructField("sale_id", LongType()), StructField("total_price", DecimalType(10, 2))])
LEDGER_COLUMNS = ["seq", "isbn", "kind", "stock_before", "stock_after", "status", "reorder"]
COMPACT_EVERY = 8  # batches between state snapshots


def _read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All batch outputs under `folder`, without the batch id."""
    state = BatchState(spark, folder.rsplit("/", 1)[0])
    return state.read_all(folder.rsplit("/", 1)[1], schema).drop("batch_id")


def stream_reorders(spark: SparkSession, movements: str, shop: Shop, out: str, checkpoint: str,
                    files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Keep every book's stock as movements arrive; emit ledger rows and pending reorders.

    LATE rows (seq at or below the largest seq read before them) are counted in
    `{out}/late` and not applied. Returns the ledger of the applied movements.
    """
    state = BatchState(spark, out)
    books = shop.books.select("isbn", "quantity_in_stock", "threshold")
    top_order = shop.publisher_orders.agg(F.coalesce(F.max("order_id"), F.lit(0)).alias("m")).first()["m"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clean, late = split_late(batch, batch_id, state)
        state.write("late", batch_id, late.select("seq", "ts", "isbn", "kind", "quantity"))
        balances = state.latest("stock", BALANCE, ["isbn"], before=batch_id)
        opening = (books.join(balances, "isbn", "left")
                   .select("isbn", F.coalesce("stock", "quantity_in_stock").alias("quantity_in_stock"), "threshold"))
        ledger = stock.stock_ledger(shop, movements=clean, books=opening).persist()
        state.write("ledger", batch_id, ledger.select(*LEDGER_COLUMNS))
        state.write("stock", batch_id, ledger.where(F.col("status") != "NOT_FOUND").groupBy("isbn")
                    .agg(F.max_by("stock_after", "seq").cast("int").alias("stock")))
        # The running number of orders made so far is kept as one row per batch.
        made = state.newest("orders_made", ORDERS_MADE, batch_id).first()
        earlier = int(made["orders"]) if made is not None else 0
        triggers = ledger.where(F.col("reorder")).join(clean.select("seq", F.col("ts").alias("order_date")), "seq")
        orders = stock.new_orders(shop, triggers.select("seq", "isbn", "order_date"), top=top_order + earlier)
        state.write("orders", batch_id, orders)
        state.write("orders_made", batch_id, spark.read.parquet(f"{out}/orders/batch_id={batch_id}")
                    .agg((F.count(F.lit(1)) + F.lit(earlier)).alias("orders")))
        if batch_id % compact_every == compact_every - 1:
            state.compact("stock", BALANCE, ["isbn"], batch_id)
        ledger.unpersist()
        batch.unpersist()

    stream = file_stream(spark, movements, SHOP_SCHEMAS["stock_movements"], files_per_trigger)
    run_to_end(stream, handle, checkpoint)
    return _read_batches(spark, f"{out}/ledger", stock.LEDGER_SCHEMA)


def _audited_batch(spark: SparkSession, shop: Shop, clean: DataFrame, state: BatchState, batch_id: int,
                   compact_every: int = COMPACT_EVERY) -> Shop:
    """A view of the shop whose request log is this batch, with tokens revoked in earlier batches."""
    if batch_id % compact_every == 0 and batch_id > 0:
        state.compact_set("revoked", REVOKED, batch_id - 1)
    revoked = state.members("revoked", REVOKED, batch_id)
    prior = revoked.select(F.lit(0).cast("long").alias("id"), "token",
                           F.lit(None).cast("timestamp_ntz").alias("expires_at"),
                           F.lit(None).cast("timestamp_ntz").alias("created_at"))
    view = shop.with_tables(api_requests=clean, revoked_tokens=prior)
    logouts = access.ok_requests(view, "POST", access.LOGOUT_PATH).select("token").distinct()
    state.write("revoked", batch_id, logouts)
    return view


def stream_access_audit(spark: SparkSession, log: str, shop: Shop, out: str, checkpoint: str,
                        files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Classify protected-route calls as the request log arrives, remembering revoked tokens."""
    state = BatchState(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clean, _ = split_late(batch, batch_id, state)
        clean = clean.persist()
        view = _audited_batch(spark, shop, clean, state, batch_id, compact_every)
        state.write("audit", batch_id, access.audit_access(view))
        clean.unpersist()
        batch.unpersist()

    stream = file_stream(spark, log, SHOP_SCHEMAS["api_requests"], files_per_trigger)
    run_to_end(stream, handle, checkpoint)
    schema = StructType([StructField("seq", LongType()), StructField("user_id", LongType()),
                         StructField("required_role", StringType()), StructField("status", StringType())])
    return _read_batches(spark, f"{out}/audit", schema)


def stream_carts(spark: SparkSession, log: str, shop: Shop, out: str, checkpoint: str,
                 files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Keep every user's cart as cart calls arrive; write the carts that change in each batch.

    The opening carts are the shop's cart snapshot. Returns the final carts.
    """
    state = BatchState(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clean, _ = split_late(batch, batch_id, state)
        clean = clean.persist()
        view = _audited_batch(spark, shop, clean, state, batch_id, compact_every)
        if batch_id == 0 or not state.read_all("carts", CART_STATE, batch_id).take(1):
            opening = shop.cart()
        else:
            opening = state.latest("carts", CART_STATE, ["user_id", "isbn"], batch_id) \
                .where(~F.col("deleted")).drop("deleted")
            # Only carts of users with calls in this batch can change.
            callers = clean.select(F.col("claim_user_id").alias("user_id")).distinct()
            opening = opening.join(callers, "user_id", "left_semi").select(*SHOP_SCHEMAS["shopping_cart"].fieldNames())
        view = view.with_tables(shopping_cart=opening)
        after = carts.carts_from_events(view).persist()
        touched = (opening.select("user_id", "isbn").unionByName(after.select("user_id", "isbn")).distinct())
        changes = (touched.join(after, ["user_id", "isbn"], "left").join(
            opening.select("user_id", "isbn", F.col("quantity").alias("_old")), ["user_id", "isbn"], "left")
            .where(~F.col("quantity").eqNullSafe(F.col("_old")) | (batch_id == 0))
            .select("user_id", "isbn", "quantity", F.col("quantity").isNull().alias("deleted")))
        state.write("carts", batch_id, changes)
        if batch_id % compact_every == compact_every - 1:
            state.compact("carts", CART_STATE, ["user_id", "isbn"], batch_id)
        after.unpersist()
        clean.unpersist()
        batch.unpersist()

    stream = file_stream(spark, log, SHOP_SCHEMAS["api_requests"], files_per_trigger)
    run_to_end(stream, handle, checkpoint)
    final = state.latest("carts", CART_STATE, ["user_id", "isbn"])
    return final.where(~F.col("deleted")).select("user_id", "isbn", "quantity")


def _cart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The lines that differ between two states of some carts, as CART_STATE rows."""
    old = before.select("user_id", "isbn", F.col("quantity").alias("_old"))
    return (after.join(old, ["user_id", "isbn"], "full").where(~F.col("quantity").eqNullSafe(F.col("_old")))
            .select("user_id", "isbn", "quantity", F.col("quantity").isNull().alias("deleted")))


def live_carts(shop: Shop, state: BatchState, before: int | None = None) -> DataFrame:
    """All carts after the batches before `before`: the snapshot, with the lines that changed since."""
    changed = state.latest("carts", CART_STATE, ["user_id", "isbn"], before)
    return (shop.cart().join(changed, ["user_id", "isbn"], "left_anti")
            .unionByName(changed.where("NOT deleted").select("user_id", "isbn", "quantity")))


def live_books(shop: Shop, state: BatchState, before: int | None = None) -> DataFrame:
    """All books, with the stock that the batches before `before` left."""
    balances = state.latest("stock", BALANCE, ["isbn"], before)
    return (shop.books.join(balances, "isbn", "left").withColumn("quantity_in_stock", F.coalesce("stock", "quantity_in_stock"))
            .select(*shop.books.columns))


def stream_checkout(spark: SparkSession, log: str, shop: Shop, out: str, checkpoint: str,
                    files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Serve cart calls and checkouts as they arrive, against carts and stock as earlier ones left them.

    Every micro-batch is served like a log of its own (see replay.serve_carts), opening with the carts of its callers and the stock of
    the books they name. So the sales don't depend on how the log is cut into batches. Sales, their lines and restock orders are
    written per batch under `out`. LATE rows are not served; they are listed in `{out}/late`. Returns the outcome of every checkout.
    """
    state = BatchState(spark, out)
    last_order, last_sale = largest_id(shop.publisher_orders, "order_id"), largest_id(shop.sale_headers, "sale_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clean, late = split_late(batch, batch_id, state)
        state.write("late", batch_id, late.select("seq", "ts", "method", "path"))
        clean = clean.persist()
        view = _audited_batch(spark, shop, clean, state, batch_id, compact_every)
        callers = clean.select(F.col("claim_user_id").alias("user_id")).distinct()
        opening = live_carts(shop, state, batch_id).join(callers, "user_id", "left_semi").persist()
        wanted = carts.cart_add_outcomes(view).select("isbn").union(opening.select("isbn")).distinct()
        books = live_books(shop, state, batch_id).join(wanted, "isbn", "left_semi").persist()
        made = state.newest("counters", COUNTERS, batch_id).first() or {"orders": 0, "sales": 0}
        served = replay.serve_carts(view.with_tables(books=books, shopping_cart=opening), merge.no_admin_requests(books),
                                    last_order + made["orders"], last_sale + made["sales"])
        for name, rows in (("checkouts", served.checkouts), ("sale_headers", served.sale_headers), ("sale_items", served.sale_items),
                           ("publisher_orders", served.orders.drop("seq"))):
            state.write(name, batch_id, rows)
        state.write("carts", batch_id, _cart_changes(opening, replay.open_carts(served.fates)))
        state.write("stock", batch_id, served.stock.where("kind = 'SELL'").groupBy("isbn").agg(F.max_by("new_quantity", "seq").alias("stock")))
        state.write("counters", batch_id, spark.range(1).select(F.lit(made["orders"] + served.orders.count()).cast("bigint").alias("orders"),
                                                                F.lit(made["sales"] + served.sale_headers.count()).cast("bigint").alias("sales")))
        if batch_id % compact_every == compact_every - 1:
            state.compact("carts", CART_STATE, ["user_id", "isbn"], batch_id)
            state.compact("stock", BALANCE, ["isbn"], batch_id)
        for used in (books, opening, clean, batch):
            used.unpersist()

    stream = file_stream(spark, log, SHOP_SCHEMAS["api_requests"], files_per_trigger)
    run_to_end(stream, handle, checkpoint)
    return _read_batches(spark, f"{out}/checkouts", CHECKOUTS)


def stream_parse_requests(spark: SparkSession, log: str, out: str, checkpoint: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Parse arriving request-log files into the typed request table, each seq once.

    Redelivered rows are dropped by the query's own deduplication state, so a
    seq is written once across micro-batches and restarts; unreadable bodies
    also go, unchanged, to `{out}/quarantine`.
    """
    state = BatchState(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = request_parsing.parse_api_requests(None, requests=batch.drop("_file", "_row"))
        state.write("table", batch_id, parsed)
        bad = parsed.where(F.col("body_status") == "BAD_BODY").select("seq")
        state.write("quarantine", batch_id, batch.join(bad, "seq", "left_semi"))
        batch.unpersist()

    stream = (file_stream(spark, log, SHOP_SCHEMAS["api_requests"], files_per_trigger)
              .drop("_file", "_row").dropDuplicates(["seq"]))
    run_to_end(stream, handle, checkpoint)
    return spark.read.parquet(f"{out}/table").drop("batch_id")


def stream_daily_sales(spark: SparkSession, sales: str, out: str, checkpoint: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Per-day sales counts and totals kept by a streaming aggregation; late sales update old days.

    The aggregation's state lives in the checkpoint, so a restart never counts
    a sale twice; each batch writes the days it changed.
    """
    state = BatchState(spark, out)
    stream = file_stream(spark, sales, SHOP_SCHEMAS["sale_headers"], files_per_trigger)
    totals = (stream.groupBy(F.to_date("sale_date").alias("date"))
              .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_price").cast("decimal(20,2)").alias("total_sales")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.write("days", batch_id, batch)

    query = (totals.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    days = spark.read.parquet(f"{out}/days")
    return (days.groupBy("date").agg(F.max_by(F.struct("total_orders", "total_sales"), "batch_id").alias("v"))
            .select("date", "v.total_orders", "v.total_sales"))
