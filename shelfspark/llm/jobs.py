"""The corpus operators applied to the tables under one folder: job(spark, root) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import (
    byte_pairs,
    decontaminate,
    languages,
    line_dedup,
    manifest,
    nearest,
    personal_data,
    phrases,
    quality,
    repeats,
    simhash,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def fold(folds: int) -> F.Column:
    """A document's fold, a checksum of its id, for splitting labelled rows into learned and held-out ones."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return byte_pairs.round_trip_digests(table(spark, root, "documents"), vocabulary())


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, how many of them other documents repeat, and a digest of what stays."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    model = quality.train(docs, table(spark, root, "labels").where(fold(4) != 2))
    return quality.score(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, and where it stands."""
    return personal_data.count_personal_data(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = table(spark, root, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, root, "documents")
    model = languages.train(docs.where(fold(5) != 0))
    return (languages.identify(docs, model, keep=["doc_id"])
            .select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat benchmark phrases, and of which items."""
    found = decontaminate.find_benchmark_text(table(spark, root, "documents"), table(spark, root, "benchmark"),
                                              keep=["doc_id"])
    listed = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"), F.sha2(listed, 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"),
                        F.size("near_items").cast("bigint").alias("n_near_items"))


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, and what each proof says when line breaks have been lost from half of the texts."""
    docs = table(spark, root, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = [F.replace("text", F.lit("\n"), F.lit("")) if name == "text" else F.col(name) for name in columns]
    tampered = F.when(fold(2) == 0, manifest.row_hash(changed))
    rows = manifest.build(docs, columns, keep={"tampered": tampered})
    folded = manifest.fold(F.coalesce("tampered", "leaf"), F.col("steps"))
    return (rows.withColumn("folded_root", folded)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_text(F.col("steps")), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two and three words in every language."""
    return phrases.collocations(table(spark, root, "documents"))


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of every document before and after passages of earlier documents are taken out, with a digest of what stays."""
    kept = repeats.drop_repeated_passages(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
