"""Prepare a document corpus for training, stage by stage.

run() applies the stages in order: drop documents in no recognisable language, drop lines
that other documents repeat, keep one document of each near-duplicate group, drop documents
with benchmark text, and encode the rest. Every stage is written as Parquet and read again,
so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import byte_pairs, decontaminate, jobs, languages, line_dedup, simhash
from shelfspark.llm.batches import unused
from shelfspark.llm.skew import spread_join
from shelfspark.session import checkpoint_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised, and write it into `lang`.

    Without any labelled text no language can be recognised. Then all texts with a letter stay, with `lang` as it is.
    """
    model = languages.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify(docs, model)
    return found.where(F.col("lang_pred") != languages.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts. Every document stays, even one of which no line is left."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows are told apart by a number of their own, so ids may repeat or be null; of rows with the
    same id one stays, and one without an id only if its whole group has none. The numbered rows
    are written to a new folder under spark.checkpoint.dir, because numbers given anew could differ.
    """
    row = unused("_row", docs.columns)
    folder = f"{checkpoint_dir(spark).rstrip('/')}/rows-{uuid.uuid4().hex}"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = simhash.near_duplicates(numbered, key=row).select(F.col(row).alias("row"), F.col("component_id").alias("group"))
    members = groups.join(numbered.select(F.col(row).alias("row"), "doc_id"), "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = members.groupBy("group").agg(F.min_by("row", order).alias("kept"), F.count("row").alias("rows")).where("rows > 1")
    copies = spread_join(groups, kept, "group", by="row").where("row <> kept").select(F.col("row").alias(row))
    return numbered.join(copies, row, "left_anti").select(docs.columns)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat phrases of the benchmark."""
    return decontaminate.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, beside its id, language and source."""
    return byte_pairs.encode(docs, jobs.vocabulary()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language_id", known_language),
    ("line_dedup", unrepeated_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", no_benchmark_text),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir` and return the encoded corpus.

    The stages' results are written to a new folder under spark.checkpoint.dir.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
