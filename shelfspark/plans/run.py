"""Run one shop job from the command line and write its result as Parquet.

    python -m shelfspark.plans.run top_books /data/shop /data/out/top_books
    python -m shelfspark.plans.run stock_ledger /data/shop /data/out/ledger --master local[8]

On a cluster, submit this module with spark-submit; the session's settings
(including spark.checkpoint.dir on shared storage) come from the submit command.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shelfspark.plans import jobs, streams
from shelfspark.session import JOB_SETTINGS


def job_names() -> list[str]:
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]
    names += [n for n in dir(streams) if n.startswith("stream_")]
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one shop job and write its result as Parquet.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the shop tables as {name}.parquet")
    parser.add_argument("out", help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"shelfspark-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if args.shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(args.shuffle_partitions))
    spark = builder.getOrCreate()
    job = getattr(jobs, args.job, None) or getattr(streams, args.job)
    job(spark, args.root).write.mode("overwrite").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
