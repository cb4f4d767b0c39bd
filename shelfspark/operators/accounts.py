"""Figures for the shop's accounts: charged revenue by book, demand while restock orders are on their way, outages and month-end stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.ordering import SEQS_PER_BLOCK, sum_before
from shelfspark.operators.stock import STOCK_LEDGER_SQL, stock_ledger
from shelfspark.sources.tables import Shop


def allocate_sale_totals(shop: Shop) -> DataFrame:
    """The total charged for every sale, spread over its books in proportion to quantity x price, to the cent.

    Shares are rounded down; the cents left over go to the lines that lost the largest fraction of one, then by isbn. A sale without a
    line of any worth gives one row without a book.
    """
    whole = "decimal(38,0)"
    headers = shop.sale_headers.select("sale_id", "sale_date", "total_price", (F.col("total_price") * 100).cast(whole).alias("cents"))
    worth = F.greatest(F.col("quantity") * F.col("price"), F.lit(0))
    lines = shop.sale_lines().select("sale_id", "isbn", "quantity", (F.coalesce(worth, F.lit(0)) * 100).cast(whole).alias("worth"))
    of_sale = Window.partitionBy("sale_id")
    shared = (headers.join(lines, "sale_id").withColumn("all", F.sum("worth").over(of_sale).cast(whole)).where(F.col("all") > 0)
              .withColumn("part", (F.col("cents") * F.col("worth")).cast(whole)).withColumn("lost", F.pmod("part", "all"))
              .withColumn("floor", F.expr("(part - lost) div all")))
    left = F.col("cents") - F.sum("floor").over(of_sale)
    place = F.row_number().over(of_sale.orderBy(F.desc("lost"), "isbn"))
    spread = shared.withColumn("extra", (place <= left).cast("int")).select(
        "sale_id", "isbn", "sale_date", "quantity", ((F.col("floor") + F.col("extra")).cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("charged"))
    worthless = headers.join(lines.where("worth > 0").select("sale_id"), "sale_id", "left_anti").select(
        "sale_id", F.lit(None).cast("string").alias("isbn"), "sale_date", F.lit(None).cast("int").alias("quantity"),
        F.col("total_price").alias("charged"))
    return spread.unionByName(worthless)


ALLOCATE_SALE_TOTALS_SQL = """
WITH l AS (SELECT sale_id, isbn, quantity, greatest(quantity * price, 0) * 100 AS worth FROM (SELECT DISTINCT * FROM sale_items)),
p AS (SELECT h.sale_id, isbn, sale_date, quantity, (total_price * 100)::HUGEINT AS cents, worth::HUGEINT AS worth,
             (sum(worth) OVER (PARTITION BY h.sale_id))::HUGEINT AS whole
      FROM l JOIN sale_headers h ON l.sale_id = h.sale_id),
s AS (SELECT *, (cents * worth) % whole AS lost, (cents * worth) // whole AS floor FROM p WHERE whole > 0),
r AS (SELECT *, cents - sum(floor) OVER (PARTITION BY sale_id) AS over,
             row_number() OVER (PARTITION BY sale_id ORDER BY lost DESC, isbn) AS place FROM s)
SELECT sale_id, isbn, sale_date, quantity, ((floor + (place <= over)::INT)::DECIMAL(14,2) / 100)::DECIMAL(10,2) AS charged FROM r
UNION ALL
SELECT sale_id, NULL, sale_date, NULL, total_price FROM sale_headers WHERE sale_id NOT IN (SELECT sale_id FROM s)
"""


def demand_during_restock(shop: Shop) -> DataFrame:
    """Per book: copies sold between the placing and the confirmation of its restock orders, against its reorder level.

    Each order looks up the copies sold before its two dates, so lines are summed once, however many orders wait at a time.
    """
    orders = (shop.publisher_orders.where("status = 'Confirmed' AND order_date IS NOT NULL AND confirmed_date IS NOT NULL")
              .join(shop.books.select("isbn", "threshold"), "isbn").select("order_id", "isbn", "threshold", "order_date", "confirmed_date"))
    sold = (shop.sale_lines().join(shop.sale_headers.select("sale_id", "sale_date"), "sale_id").join(orders.select("isbn").distinct(), "isbn", "left_semi")
            .groupBy("isbn", F.col("sale_date").alias("at")).agg(F.sum("quantity").alias("copies")))
    ends = orders.select("isbn", "order_id", F.explode(F.array(
        F.struct(F.col("order_date").alias("at"), F.lit(-1).alias("sign")),
        F.struct(F.col("confirmed_date").alias("at"), F.lit(1).alias("sign")))).alias("end")).select("isbn", "order_id", "end.*")
    moments = ends.unionByName(sold, allowMissingColumns=True)
    # At one moment, a date comes before the sales, which count from then on.
    summed = sum_before(moments, "isbn", F.to_date("at"), [F.col("at"), F.col("order_id").isNull()], {"before": F.col("copies")})
    demand = summed.where("order_id IS NOT NULL").groupBy("order_id").agg(F.sum(F.col("before") * F.col("sign")).alias("demand"))
    waited = orders.join(demand, "order_id").withColumn(
        "demand", F.when(F.col("confirmed_date") > F.col("order_date"), F.col("demand")).otherwise(0))
    return (waited.groupBy("isbn", "threshold").agg(
        F.count("demand").alias("orders"), F.avg("demand").alias("avg_demand"), F.max("demand").cast("bigint").alias("max_demand"),
        F.count(F.when(F.col("demand") >= F.col("threshold"), 1)).alias("short_orders"))
        .select("isbn", "orders", "avg_demand", "max_demand", "threshold", "short_orders"))


DEMAND_DURING_RESTOCK_SQL = """
WITH s AS (SELECT isbn, sale_date, quantity FROM (SELECT DISTINCT * FROM sale_items) JOIN sale_headers USING (sale_id)),
d AS (SELECT o.order_id, o.isbn, threshold, coalesce(sum(quantity), 0) AS demand
      FROM publisher_orders o JOIN books USING (isbn)
      LEFT JOIN s ON s.isbn = o.isbn AND sale_date >= order_date AND sale_date < confirmed_date
      WHERE status = 'Confirmed' AND order_date IS NOT NULL AND confirmed_date IS NOT NULL GROUP BY ALL)
SELECT isbn, count(*) AS orders, avg(demand) AS avg_demand, max(demand)::BIGINT AS max_demand, threshold,
       count(*) FILTER (demand >= threshold) AS short_orders
FROM d GROUP BY isbn, threshold
"""


def stock_outages(shop: Shop) -> DataFrame:
    """Every period in which a book was sold out, with the sales refused meanwhile.

    A period begins when a movement takes stock to 0 or less, or before the log for a book that opens so.
    """
    opening = shop.books.select("isbn", (F.coalesce("quantity_in_stock", F.lit(0)) <= 0).cast("int").alias("opened"))
    ledger = stock_ledger(shop).where("status IN ('OK', 'NEGATIVE_STOCK')")
    begins = (F.col("stock_before") > 0) & (F.col("stock_after") <= 0)
    ends = (F.col("stock_before") <= 0) & (F.col("stock_after") > 0)
    refused = (F.col("status") == "NEGATIVE_STOCK") & (F.col("stock_before") <= 0)
    events = ledger.select("seq", "isbn", begins.cast("int").alias("begins"), ends.alias("ends"), refused.alias("refused")).where(
        "begins = 1 OR ends OR refused")
    numbered = sum_before(events, "isbn", F.floor(F.col("seq") / SEQS_PER_BLOCK), [F.col("seq")], {"earlier": F.col("begins")})
    moves = shop.movements().select("seq", "ts", "quantity")
    numbered = (numbered.join(moves, "seq").join(opening, "isbn")
                .select("isbn", (F.col("earlier") + F.col("begins") + F.col("opened")).cast("int").alias("outage"), "ts", "quantity", "begins", "ends", "refused"))
    opened = opening.where("opened = 1").select("isbn", F.lit(1).alias("outage"), F.lit(0).alias("begins"), F.lit(False).alias("ends"),
                                                F.lit(False).alias("refused"))
    return (numbered.unionByName(opened, allowMissingColumns=True).groupBy("isbn", "outage").agg(
        F.max(F.when(F.col("begins") == 1, F.col("ts"))).alias("started_at"), F.max(F.when(F.col("ends"), F.col("ts"))).alias("ended_at"),
        F.count(F.when(F.col("refused"), 1)).alias("refused_sales"),
        F.coalesce(F.sum(F.when(F.col("refused"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("refused_copies")))


STOCK_OUTAGES_SQL = f"""
WITH ledger AS ({STOCK_LEDGER_SQL}),
e AS (SELECT l.*, m.ts, m.quantity, b.isbn IS NOT NULL AND coalesce(b.quantity_in_stock, 0) <= 0 AS opened,
             sum((stock_before > 0 AND stock_after <= 0)::INT) OVER (PARTITION BY l.isbn ORDER BY l.seq) AS begun
      FROM ledger l JOIN (SELECT DISTINCT ON (seq) * FROM stock_movements) m USING (seq) JOIN books b ON b.isbn = l.isbn),
p AS (SELECT isbn, (begun + opened::INT)::INT AS outage, ts, quantity, status, stock_before, stock_after FROM e
      WHERE stock_before <= 0 OR stock_after <= 0
      UNION ALL SELECT isbn, 1, NULL, NULL, NULL, NULL, NULL FROM books WHERE coalesce(quantity_in_stock, 0) <= 0)
SELECT isbn, outage, max(ts) FILTER (stock_before > 0) AS started_at, max(ts) FILTER (stock_after > 0) AS ended_at,
       count(*) FILTER (status = 'NEGATIVE_STOCK' AND stock_before <= 0) AS refused_sales,
       coalesce(sum(quantity) FILTER (status = 'NEGATIVE_STOCK' AND stock_before <= 0), 0)::BIGINT AS refused_copies
FROM p GROUP BY isbn, outage
"""


def month_end_stock(shop: Shop) -> DataFrame:
    """Copies in stock and their value at current prices, per category, at the end of every month with a movement.

    A movement counts in the month of its own time, even if it arrived later.
    """
    month = F.last_day("ts")
    months = [row["month"] for row in shop.stock_movements.select(month.alias("month")).distinct().collect()]
    books = shop.books.select("isbn", "category", "selling_price", F.coalesce("quantity_in_stock", F.lit(0)).alias("opening"))
    if not months:
        return books.where("false").select(F.lit(None).cast("date").alias("month_end"), "category", F.lit(0).cast("bigint").alias("copies"),
                                           F.lit(0).cast("decimal(31,2)").alias("value"))
    changes = (stock_ledger(shop).where("status = 'OK'").join(shop.movements().select("seq", month.alias("month_end")), "seq")
               .groupBy("isbn", "month_end").agg(F.sum(F.col("stock_after").cast("bigint") - F.col("stock_before")).alias("copies")))
    worth = (F.col("copies").cast("decimal(20,0)") * F.col("selling_price")).alias("value")
    moved = changes.join(books, "isbn").select("category", "month_end", "copies", worth)
    # The calendar bounds the months. Each category opens before the first of them, and has a row for each.
    grid = books.select("category").distinct().select("category", F.explode(F.array(*map(F.lit, sorted(months)))).alias("month_end"),
                                                      F.lit(0).cast("bigint").alias("copies"), F.lit(0).cast("decimal(31,2)").alias("value"))
    opened = books.withColumn("copies", F.col("opening").cast("bigint")).select("category", F.lit(min(months)).alias("month_end"), "copies", worth)
    sums = moved.unionByName(opened).unionByName(grid).groupBy("category", "month_end").agg(F.sum("copies").alias("copies"), F.sum("value").alias("value"))
    so_far = Window.partitionBy("category").orderBy("month_end")
    return sums.select("month_end", "category", F.sum("copies").over(so_far).alias("copies"),
                       F.sum("value").over(so_far).cast("decimal(31,2)").alias("value"))


MONTH_END_STOCK_SQL = f"""
WITH ledger AS ({STOCK_LEDGER_SQL}),
c AS (SELECT l.isbn, last_day(ts) AS month_end, stock_after - stock_before AS copies
      FROM ledger l JOIN (SELECT DISTINCT ON (seq) * FROM stock_movements) USING (seq) WHERE status = 'OK'),
s AS (SELECT m.month_end, b.isbn, b.category, b.selling_price,
             coalesce(b.quantity_in_stock, 0) + coalesce((SELECT sum(copies) FROM c WHERE c.isbn = b.isbn AND c.month_end <= m.month_end), 0) AS stock
      FROM books b, (SELECT DISTINCT last_day(ts) AS month_end FROM stock_movements) m)
SELECT month_end, category, sum(stock)::BIGINT AS copies, sum(stock * selling_price)::DECIMAL(31,2) AS value FROM s GROUP BY ALL
"""
