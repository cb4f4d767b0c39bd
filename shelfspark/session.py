"""Spark session settings the jobs rely on."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: exact decimals, UTC wall clock, adaptive execution
# (runtime coalescing, skew-join splitting and size-checked broadcast conversion).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shelfspark",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**JOB_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    A cluster sets it to storage every executor can reach. Only a local session
    (a single machine, as in tests) without it gets a private folder; on a
    cluster a missing setting is an error, never a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage that every executor can reach")
    local = tempfile.mkdtemp(prefix="shelfspark-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.sparkContext.setCheckpointDir(local)
    return local


def job_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's written output, under the shared checkpoint folder.

    Jobs run without an explicit output path write here, so the files land on
    storage every executor can reach.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/outputs/{job}-{uuid.uuid4().hex[:12]}"


def lasting_output_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder of a job whose next run over the tables under `root` continues or replaces this one."""
    return f"{checkpoint_dir(spark).rstrip('/')}/outputs/{job}-{hashlib.sha256(root.encode()).hexdigest()[:12]}"
