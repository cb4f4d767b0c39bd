"""Groups of rows that are linked by shared keys, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_dir


def linked_groups(members: DataFrame) -> DataFrame:
    """(id, first): for every id in `members` (id, key), the smallest id that it is linked to by shared keys.

    In every round an id and the first one it knows learn the smallest first one known for any of its keys, and then look up
    what that one knows. So distances double, and long chains take few rounds. Keys with many ids are only aggregated.
    """
    checkpoint_dir(members.sparkSession)
    members = members.distinct().checkpoint()
    known = members.select("id").distinct().withColumn("first", F.col("id")).checkpoint()
    while True:
        lowest = members.join(known, "id").groupBy("key").agg(F.min("first").alias("low"))
        heard = members.join(lowest, "key").groupBy("id").agg(F.min("low").alias("low")).join(known, "id")
        told = heard.select("id", "low").unionByName(heard.select(F.col("first").alias("id"), "low")).groupBy("id").agg(F.min("low").alias("low"))
        learned = known.join(told, "id", "left").select("id", F.least("first", "low").alias("next")).checkpoint()
        beyond = learned.select(F.col("id").alias("next"), F.col("next").alias("first"))
        after = learned.join(beyond, "next").select("id", "first").checkpoint()
        if after.join(known.withColumnRenamed("first", "before"), "id").where("first <> before").isEmpty():
            return after
        known = after
