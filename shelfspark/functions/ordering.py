"""Consecutive numbering of rows in a total order, without a single-partition window.

A window with no PARTITION BY moves every row into one task. Instead, rows are
range-partitioned by the order, each partition numbers its rows locally, and a
small table with one count per partition supplies the offsets. The offset table
has one row per partition, so broadcasting it is bounded by the partition count,
not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_dir

#: Rows numbered by arrival are cut into ranges of this many numbers where one key may have very many of them.
SEQS_PER_BLOCK = 1_000_000
_PART = "_ord_part"
_MID = "_ord_mid"


def sorted_by_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Bring the rows of each `key` together in one partition, sorted by `key` and `order`, for a fold.

    The exchange is on a hash of the key. For the key itself Spark may leave it out when the
    rows come from a union of joins on that key, and the union loses that partitioning when
    adaptive execution turns such a join into a broadcast.
    """
    return df.repartition(F.xxhash64(key)).sortWithinPartitions(key, order)


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 1,
                offset: Column | None = None) -> DataFrame:
    """Add column `name` numbering the rows start, start+1, ... in `order`.

    `order` must be a total order (end it with a unique key) for the numbers to
    be reproducible. `offset`, when given, is an expression added to every number
    (for example the largest existing id, taken from a one-row DataFrame joined
    in beforehand).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = (ordered.withColumn(_PART, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id()))
    # Materialise once so that the counts and the numbers see the same partitions.
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_ord_n"))
    offsets = counts.select(
        _PART, (F.sum("_ord_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_ord_before"))
    local = F.col(_MID) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    number = F.coalesce(F.col("_ord_before"), F.lit(0)) + local + F.lit(start)
    if offset is not None:
        number = number + offset
    return (tagged.join(F.broadcast(offsets), _PART)
            .withColumn(name, number.cast("bigint"))
            .drop(_PART, _MID, "_ord_before"))


def max_before(df: DataFrame, order_col: str, value_col: str, name: str,
               rows_per_block: int = 2_000_000) -> DataFrame:
    """Add `name`: the largest `value_col` over rows with a smaller `order_col` (NULL for none).

    A prefix maximum over the whole table, computed without a global window:
    rows are cut into ranges of `order_col` sized from the table's count, each
    range takes a running maximum inside itself, and a small table of range
    maxima (one row per range) supplies the maximum of all earlier ranges.
    `order_col` must be unique.
    """
    # One small aggregate fixes the range width; only its single row reaches the driver.
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n:
        return df.withColumn(name, F.lit(None).cast(df.schema[value_col].dataType))
    blocks = max(1, -(-n // rows_per_block))
    width = max(1, -(-(hi - lo + 1) // blocks))
    tagged = df.withColumn("_mb_block", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)))
    block_max = tagged.groupBy("_mb_block").agg(F.max(value_col).alias("_mb_max"))
    earlier = block_max.select(
        "_mb_block",
        F.max("_mb_max").over(Window.orderBy("_mb_block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_mb_earlier"))
    inside = F.max(value_col).over(Window.partitionBy("_mb_block").orderBy(order_col)
                                   .rowsBetween(Window.unboundedPreceding, -1))
    return (tagged.withColumn("_mb_inside", inside)
            .join(F.broadcast(earlier), "_mb_block")
            .withColumn(name, F.greatest("_mb_inside", "_mb_earlier"))
            .drop("_mb_block", "_mb_inside", "_mb_earlier"))


def largest_id(table: DataFrame, id_col: str) -> int:
    """The largest value of an id column (0 for an empty table); one aggregate row reaches the driver."""
    row = table.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_ids(rows: DataFrame, order: list[Column], id_col: str, existing: DataFrame | None = None,
               start_after: int | None = None) -> DataFrame:
    """Give `rows` new ids in `order`, continuing after the largest id of `existing` without gaps."""
    top = start_after if start_after is not None else (largest_id(existing, id_col) if existing is not None else 0)
    return number_rows(rows, order, id_col, start=top + 1)


def sum_before(df: DataFrame, key: str, block: Column, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Add the sums of some values over the earlier rows of the same `key` in `order` (0 for none), under their names.

    `block` cuts the rows of a key into ranges of `order`, so several tasks share a key with many rows: each block
    is summed on its own, and the sums of whole blocks, one row each, give what lies before it.
    """
    rows = df.select("*", block.alias("_sb_block"), *(value.alias(f"_sb_{name}") for name, value in values.items()))
    earlier = Window.partitionBy("_sb_key").orderBy("_sb_at").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(F.col(key).alias("_sb_key"), F.col("_sb_block").alias("_sb_at"))
              .agg(*(F.sum(f"_sb_{name}").alias(f"_sb_{name}") for name in values))
              .select("_sb_key", "_sb_at", *(F.sum(f"_sb_{name}").over(earlier).alias(f"_sb_{name}_before") for name in values)))
    inside = Window.partitionBy(key, "_sb_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = [(F.coalesce(f"_sb_{name}_inside", F.lit(0)) + F.coalesce(f"_sb_{name}_before", F.lit(0))).alias(name) for name in values]
    return (rows.select("*", *(F.sum(f"_sb_{name}").over(inside).alias(f"_sb_{name}_inside") for name in values))
            .join(blocks, F.col(key).eqNullSafe(F.col("_sb_key")) & (F.col("_sb_block") == F.col("_sb_at")))
            .select(*df.columns, *sums))
