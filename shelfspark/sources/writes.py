"""Appending rows to the shop's tables and writing tables out.

Parquet tables cannot be updated in place, so a job makes new rows or whole
new tables and these helpers write them to a new folder. Sales are written
partitioned by month so that date-range reports read only the months they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.schemas import SHOP_SCHEMAS
from shelfspark.session import job_output_dir

# Columns that partition a written table, derived from its own columns.
PARTITIONS = {
    "sale_headers": ("sale_month", lambda: F.date_format("sale_date", "yyyy-MM")),
}


def store(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write a job's result or a table's new state to `{out}/{name}` and return it as stored."""
    path = f"{out.rstrip('/')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def keep_round(df: DataFrame) -> DataFrame:
    """Write the rows that one round of a loop leaves to the next, and return them as stored.

    Spark takes a join to be as large as the product of its sides, and a checkpoint hands that estimate on. Where every
    round joins a table with what it led to, the estimate gets twice as many digits each time, until the driver's memory is
    full of them. Stored rows are as large as their files.
    """
    return store(df, job_output_dir(df.sparkSession, "rounds"), "rows")


class Rounds:
    """Named tables that every round of a loop writes anew (see keep_round), for tables too large to keep them of all rounds.

    A table may be read until its name has been written twice more.
    """

    def __init__(self, spark: SparkSession):
        self._out = job_output_dir(spark, "rounds")
        self._written: dict[str, int] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        turn = self._written[name] = self._written.get(name, 0) + 1
        path = f"{self._out}/{name}-{turn % 2}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)


def append_rows(rows: DataFrame, out: str, name: str) -> DataFrame:
    """Write rows that a job adds to a shop table, in the table's declared columns and types.

    Only the new rows are written, to `{out}/{name}`: their files join those of the table,
    which is never copied.
    """
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SHOP_SCHEMAS[name].fields])
    return store(typed, out, name)


def write_table(df: DataFrame, path: str, name: str) -> None:
    """Write a shop table as Parquet; sales get a month partition column for pruning."""
    if name in PARTITIONS:
        column, value = PARTITIONS[name]
        # A few tasks per month write its files, instead of every task one file for every month.
        dated = df.withColumn(column, value()).repartition(column, F.pmod(F.xxhash64(*df.columns), F.lit(4)))
        dated.write.mode("overwrite").partitionBy(column).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
