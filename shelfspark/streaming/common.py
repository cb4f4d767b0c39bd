"""Shared pieces of the streaming jobs: file sources, versioned batch state and the LATE rule.

The shop's streams are logs of files that arrive in order. Each job runs as a
Structured Streaming query whose foreachBatch sink does the work of one
micro-batch with ordinary DataFrame operations. Everything a batch writes lives
under a folder named by its batch id and is written in overwrite mode, so a
batch replayed after a failure replaces its own output instead of adding to
it; the streaming checkpoint guarantees a replayed batch sees the same files.
State that outlives a batch (balances, carts, revoked tokens, the largest seq
read so far) is kept as per-batch deltas; a batch reads the newest value of
each key from the batches before it, starting from the newest snapshot, which
the jobs write every few batches so that reads do not grow with the stream's age.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS_PER_BLOCK = 500_000


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """(file system, path) as Hadoop sees them, for a local path or any URI that Spark can read."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files at `path` (a folder, or one file) with file order columns.

    Adds `_file` (file name) and `_row` (row position in its file).
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files, place = hadoop_path(spark, path)
    if files.exists(place) and files.getFileStatus(place).isFile():
        reader = reader.option("pathGlobFilter", place.getName())
        path = place.getParent().toString()
    stream = reader.parquet(path)
    return stream.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class BatchState:
    """Per-batch outputs and state deltas under one folder, addressed by batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._complete: dict[str, set[int]] = {}

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def _batches(self, name: str) -> list[int]:
        """The batches of `name` that were written completely, in order."""
        files, folder = hadoop_path(self.spark, f"{self.root}/{name}")
        if not files.exists(folder):
            return []
        known = self._complete.setdefault(name, set())
        found = {int(status.getPath().getName().split("=", 1)[1]) for status in files.listStatus(folder)
                 if status.getPath().getName().startswith("batch_id=")}
        # A complete batch stays complete, so only new ones are looked into.
        known |= {batch for batch in found - known
                  if files.exists(hadoop_path(self.spark, f"{self.root}/{name}/batch_id={batch}/_SUCCESS")[1])}
        return sorted(known & found)

    def read_all(self, name: str, schema: StructType, before: int | None = None) -> DataFrame:
        """Every delta of `name` from batches before `before` (all when None), with batch_id."""
        return self._read(name, schema, [b for b in self._batches(name) if before is None or b < before])

    def _read(self, name: str, schema: StructType, ids: list[int]) -> DataFrame:
        if not ids:
            return self.spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))
        paths = [f"{self.root}/{name}/batch_id={b}" for b in ids]
        return (self.spark.read.schema(schema).parquet(*paths)
                .withColumn("batch_id", F.regexp_extract(F.input_file_name(), r"batch_id=(\d+)", 1).cast("int")))

    def latest(self, name: str, schema: StructType, keys: list[str], before: int | None = None) -> DataFrame:
        """The newest row per key among batches before `before`.

        Reads the newest snapshot (see `compact`) and only the deltas written after it.
        """
        values = [c for c in schema.fieldNames() if c not in keys]
        snaps = [b for b in self._batches(f"{name}_snapshot") if before is None or b < before]
        base = snaps[-1] if snaps else None
        ids = [b for b in self._batches(name) if (before is None or b < before) and (base is None or b > base)]
        rows = self._read(name, schema, ids)
        if base is not None:
            rows = self._read(f"{name}_snapshot", schema, [base]).unionByName(rows)
        return (rows.groupBy(*keys)
                .agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*keys, "_v.*"))

    def compact(self, name: str, schema: StructType, keys: list[str], batch_id: int) -> None:
        """Write the newest row per key as of `batch_id` as a snapshot, so later reads skip older deltas."""
        self.write(f"{name}_snapshot", batch_id, self.latest(name, schema, keys, before=batch_id + 1))

    def members(self, name: str, schema: StructType, before: int) -> DataFrame:
        """Distinct rows of a growing set kept as per-batch additions, from batches before `before`.

        Reads the newest snapshot (see `compact_set`) and the additions after it.
        """
        snaps = [b for b in self._batches(f"{name}_snapshot") if b < before]
        base = snaps[-1] if snaps else None
        ids = [b for b in self._batches(name) if b < before and (base is None or b > base)]
        rows = self._read(name, schema, ids)
        if base is not None:
            rows = self._read(f"{name}_snapshot", schema, [base]).unionByName(rows)
        return rows.select(*schema.fieldNames()).distinct()

    def compact_set(self, name: str, schema: StructType, batch_id: int) -> None:
        """Write every member as of `batch_id` as a snapshot, so later reads skip older additions."""
        self.write(f"{name}_snapshot", batch_id, self.members(name, schema, batch_id + 1))

    def newest(self, name: str, schema: StructType, before: int) -> DataFrame:
        """The rows of the newest batch of `name` before `before` (empty when there is none)."""
        ids = [b for b in self._batches(name) if b < before]
        return self._read(name, schema, ids[-1:])


SEQMAX_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "seq_max", "type": "long", "nullable": True, "metadata": {}}]})


def split_late(batch: DataFrame, batch_id: int, state: BatchState) -> tuple[DataFrame, DataFrame]:
    """(in-order rows, LATE rows) of a micro-batch.

    A row is LATE when its seq is at or below the largest seq read before it:
    in earlier batches, or earlier in this batch in file order. The new largest
    seq is recorded for the next batch.
    """
    # The recorded largest seq only grows, so the newest record holds it.
    before = state.newest("seq_max", SEQMAX_SCHEMA, batch_id).agg(F.max("seq_max").alias("m")).first()["m"]
    # Rows are read file by file, in order of file name and row. Files are cut into blocks; one row
    # per block carries the largest seq of all blocks before it.
    placed = batch.withColumn("_block", F.floor(F.col("_row") / ROWS_PER_BLOCK))
    so_far = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("_file", "_block").agg(F.max("seq").alias("_top"))
              .select("_file", "_block", F.max("_top").over(so_far).alias("_earlier")))
    in_block = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    flagged = placed.withColumn("_inside", F.max("seq").over(in_block)).join(blocks, ["_file", "_block"])
    seen = F.greatest("_inside", "_earlier", F.lit(before).cast("long"))
    flagged = flagged.withColumn("_late", F.coalesce(F.col("seq") <= seen, F.lit(False)))
    top = batch.agg(F.max("seq").alias("seq_max"))
    if before is not None:
        top = top.select(F.greatest("seq_max", F.lit(before).cast("long")).alias("seq_max"))
    state.write("seq_max", batch_id, top)
    kept = [c for c in batch.columns if c not in ("_file", "_row")]
    clean = flagged.where(~F.col("_late")).select(*kept)
    late = flagged.where(F.col("_late")).select(*kept)
    return clean, late
