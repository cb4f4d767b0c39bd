"""Sales analytics: approximate counts and quantiles, co-purchases and demand forecasts.

The approximate jobs trade exactness for bounded state: HyperLogLog sketches
for distinct buyers, mergeable heavy-hitter summaries for best sellers and
quantile sketches for sale values, each merged across partitions by Spark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfspark.functions.dates import add_months, as_date
from shelfspark.functions.shares import tasks_for
from shelfspark.session import checkpoint_dir
from shelfspark.sources.tables import Shop


def approx_distinct_buyers(shop: Shop, registers_log2: int = 14) -> DataFrame:
    """Estimated number of different customers per book.

    A HyperLogLog sketch with 2^14 registers errs by about 0.7%, and counts small numbers
    of buyers almost exactly.
    """
    buyers = (shop.sale_items.select("sale_id", "isbn")
              .join(shop.sale_headers.where(F.col("user_id").isNotNull()).select("sale_id", "user_id"), "sale_id")
              .join(shop.books.select("isbn"), "isbn", "left_semi"))
    return (buyers.groupBy("isbn")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(registers_log2))).cast("double")
                 .alias("buyers_estimate")))


APPROX_DISTINCT_BUYERS_SQL = """
SELECT i.isbn, COUNT(DISTINCT h.user_id)::DOUBLE AS buyers_estimate
FROM sale_items i JOIN sale_headers h USING (sale_id)
WHERE h.user_id IS NOT NULL AND i.isbn IN (SELECT isbn FROM books)
GROUP BY i.isbn
"""

HEAVY_SCHEMA = StructType([StructField("isbn", StringType()), StructField("copies", LongType())])
TOTAL_KEY = "\u0000total"


def heavy_hitter_summaries(capacity: int):
    """A per-partition weighted Misra-Gries summary of copies per isbn.

    Each partition keeps at most `capacity` counters; a counter undercounts its
    isbn by at most (copies in the partition) / (capacity + 1). The partition's
    total is emitted under a reserved key.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        total = 0
        for batch in batches:
            sums = batch.groupby("isbn", dropna=True)["quantity"].sum()
            total += int(batch["quantity"].sum())
            for isbn, qty in sums.items():
                counters[isbn] = counters.get(isbn, 0) + int(qty)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: v - cut for k, v in counters.items() if v > cut}
        rows = list(counters.items()) + [(TOTAL_KEY, total)]
        yield pd.DataFrame(rows, columns=["isbn", "copies"])
    return summarise


def approx_top_books(shop: Shop, share: float = 0.01, capacity: int = 2000) -> DataFrame:
    """Books holding at least `share` of all copies sold, with approximate copy counts, in one pass.

    Partition summaries are summed per isbn; the merged count of an isbn lies
    within N / (capacity + 1) below its true count, N being all copies. Rows
    are kept when their estimate reaches share x N minus that bound, so every
    book at or above the share is listed and none below half of it.
    """
    items = shop.sale_items.select("isbn", F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"))
    checkpoint_dir(shop.spark)
    # The merged summaries hold at most `capacity` rows per input partition; keeping
    # them lets the total and the filter read the log only once.
    merged = (items.mapInPandas(heavy_hitter_summaries(capacity), HEAVY_SCHEMA)
              .groupBy("isbn").agg(F.sum("copies").alias("copies"))).checkpoint(eager=True)
    total_row = merged.where(F.col("isbn") == TOTAL_KEY).first()
    total = int(total_row["copies"]) if total_row else 0
    threshold = total * share - total / (capacity + 1)
    return (merged.where((F.col("isbn") != TOTAL_KEY) & (F.col("copies") >= F.lit(threshold)))
            .select("isbn", F.col("copies").cast("bigint").alias("copies_estimate")))


def approx_sale_value_quantiles(shop: Shop, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale totals per month."""
    per_month = (shop.sale_headers.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"))
                 .agg(F.percentile_approx(F.col("total_price").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q")))
    return per_month.select("month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def books_bought_together(shop: Shop, min_sales: int = 20) -> DataFrame:
    """Pairs of books (isbn_a < isbn_b) found together in at least `min_sales` sales.

    A pair can only be that frequent when both books are, so lines of books in
    fewer than `min_sales` sales are dropped before lines are paired within a
    sale; only the surviving lines are self-joined. Lines and pairs are dealt out
    among as many tasks as the number of lines asks for.
    """
    tasks = tasks_for(shop.sale_items)
    lines = (shop.sale_items.select("sale_id", "isbn").where(F.col("isbn").isNotNull())
             .repartition(tasks, "sale_id").distinct())
    support = lines.groupBy("isbn").agg(F.count(F.lit(1)).alias("sales_a"))
    frequent = support.where(F.col("sales_a") >= min_sales)
    kept = (lines.join(frequent.select("isbn").hint("shuffle_hash"), "isbn", "left_semi")
            .repartition(tasks, "sale_id"))
    a = kept.select("sale_id", F.col("isbn").alias("isbn_a"))
    b = kept.select("sale_id", F.col("isbn").alias("isbn_b"))
    pairs = (a.join(b, "sale_id").where(F.col("isbn_a") < F.col("isbn_b"))
             .repartition(tasks, "isbn_a", "isbn_b")
             .groupBy("isbn_a", "isbn_b").agg(F.count(F.lit(1)).alias("together"))
             .where(F.col("together") >= min_sales))
    return (pairs.join(frequent.select(F.col("isbn").alias("isbn_a"), "sales_a"), "isbn_a")
            .select("isbn_a", "isbn_b", "together", (F.col("together") / F.col("sales_a")).cast("double").alias("share_a")))


BOOKS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT sale_id, isbn FROM sale_items WHERE isbn IS NOT NULL),
s AS (SELECT isbn, COUNT(*) AS n FROM l GROUP BY isbn),
p AS (SELECT a.isbn AS isbn_a, b.isbn AS isbn_b, COUNT(*)::BIGINT AS together
      FROM l a JOIN l b ON a.sale_id = b.sale_id AND a.isbn < b.isbn GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT p.isbn_a, p.isbn_b, p.together, (p.together / s.n)::DOUBLE AS share_a FROM p JOIN s ON s.isbn = p.isbn_a
"""


def monthly_copies(shop: Shop) -> DataFrame:
    """Copies per book and calendar month (first day) over distinct sale lines."""
    headers = shop.sale_headers.select("sale_id", F.trunc(F.to_date("sale_date"), "month").alias("month"))
    return (shop.sale_lines().join(headers, "sale_id").groupBy("isbn", "month")
            .agg(F.sum("quantity").cast("long").alias("copies")))


def forecast_book_demand(shop: Shop, last_month: str | dt.date = "2024-11-01", fade: float = 0.9) -> DataFrame:
    """Predicted copies of each sold book in the month after `last_month`.

    The prediction is a weighted median of the book's copies over all months up to and
    including `last_month`. Each month weighs `fade` times the month after it, and months
    without sales count as zero. Monthly counts are small and skewed, so the median beats
    both the mean and last month's count on absolute error in held-out months.
    """
    end = as_date(last_month).replace(day=1)
    monthly = (monthly_copies(shop).join(shop.books.select("isbn"), "isbn", "left_semi")
               .withColumn("age", F.months_between(F.lit(end), "month").cast("int")))
    sold = monthly.select("isbn").distinct()
    past = monthly.where(F.col("age") >= 0).withColumn("weight", F.pow(F.lit(fade), F.col("age")))
    oldest = past.agg(F.max("age").alias("m")).first()["m"]
    half = sum(fade ** age for age in range((oldest or 0) + 1)) / 2
    listed = past.groupBy("isbn").agg(F.array_sort(F.collect_list(F.struct("copies", "weight"))).alias("months"),
                                      F.sum("weight").alias("heard"))
    # Months without sales come first in the order of copies; then weights add up to half of the total.
    start = F.struct((F.lit(2 * half) - F.col("heard")).alias("weight"), F.lit(0.0).alias("copies"))
    median = F.aggregate("months", start, lambda found, month: F.struct(
        (found["weight"] + month["weight"]).alias("weight"),
        F.when(found["weight"] >= half, found["copies"]).otherwise(month["copies"].cast("double")).alias("copies")))
    predicted = listed.select("isbn", median["copies"].alias("copies"))
    return (sold.join(predicted, "isbn", "left")
            .select("isbn", F.greatest(F.coalesce("copies", F.lit(0.0)), F.lit(0.0)).alias("predicted_copies")))


def forecast_error(shop: Shop, last_month: str = "2024-10-01", year: int = 2024) -> DataFrame:
    """Mean absolute error of the forecast and of repeating last month, on the following month.

    Evaluated over books sold in `year`; one row with model_mae and naive_mae.
    """
    end = as_date(last_month).replace(day=1)
    target = add_months(end, 1)
    monthly = monthly_copies(shop)
    books = (monthly.where(F.year("month") == year).join(shop.books.select("isbn"), "isbn", "left_semi")
             .select("isbn").distinct())
    actual = monthly.where(F.col("month") == F.lit(target)).select("isbn", F.col("copies").alias("y"))
    naive = monthly.where(F.col("month") == F.lit(end)).select("isbn", F.col("copies").alias("n"))
    predicted = forecast_book_demand(shop, end)
    scored = (books.join(predicted, "isbn", "left").join(actual, "isbn", "left").join(naive, "isbn", "left")
              .fillna(0, subset=["y", "n"]).fillna(0.0, subset=["predicted_copies"]))
    return scored.agg(F.avg(F.abs(F.col("predicted_copies") - F.col("y"))).alias("model_mae"),
                      F.avg(F.abs(F.col("n") - F.col("y"))).alias("naive_mae"))
