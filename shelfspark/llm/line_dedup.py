"""Remove lines that several documents share, keeping each in one document only.

A line counts as repeated when at least two documents hold it, ignoring ASCII case and
white space at its ends. A Bloom filter of the line hashes that two documents share finds
the suspects. Only lines found in that filter are shuffled, as digests with their document id, to confirm the repeats exactly and to
choose the document that keeps the line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import add_columns, unused
from shelfspark.llm.skew import spread_join
from shelfspark.llm.twice_seen import HASHES, TwiceSeen, by_segment
from shelfspark.session import checkpoint_dir

BLANK = " \t\n\x0b\x0c\r"


def line_keys(text: str, shortest: int) -> list[bytes | None]:
    """One key per line of the text; None for lines too short to count as repeats."""
    stripped = (line.strip(BLANK) for line in text.split("\n"))
    return [line.encode().lower() if len(line) >= shortest else None for line in stripped]


def digest(key: bytes) -> bytes:
    """A 128-bit cryptographic digest: lines are the same exactly when their digests are."""
    return hashlib.blake2b(key, digest_size=16).digest()


def _hash_lines(docs: DataFrame, text: str, shortest: int) -> DataFrame:
    """Per batch of documents and filter segment: the line hashes seen, and those seen in two or more documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.array([xxhash.xxh3_64_intdigest(key) for value in batch.column(0).to_pylist() if value
                               for key in set(line_keys(value, shortest)) - {None}], np.uint64)
            seen, copies = np.unique(hashes, return_counts=True)
            yield by_segment(seen, seen[copies > 1])

    return docs.select(text).mapInArrow(run, HASHES)


def _suspects(docs: DataFrame, key: str, text: str, shortest: int, twice: TwiceSeen) -> DataFrame:
    """(key, line): the digest of every distinct line of a document that the twice-seen filter holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 2000) for whole in batches for i in range(0, whole.num_rows, 2000)):
            rows, lines = [], []
            for row, value in enumerate(batch.column(1).to_pylist()):
                found = set(line_keys(value, shortest)) - {None} if value else ()
                lines += found
                rows += [row] * len(found)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
            kept = np.flatnonzero(twice.holds(hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.array(rows, np.int64)[kept])),
                 pa.array([digest(lines[i]) for i in kept.tolist()], pa.binary())], names=["key", "line"])

    found = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint"), text)
    return found.mapInArrow(run, "key bigint, line binary")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 10,
                        bits_per_line: int = 16, largest_filter: int = 64 << 20) -> DataFrame:
    """Remove repeated lines from `text` and append `n_lines` (before) and `n_dropped`.

    Lines of at least `shortest` characters that two or more documents hold stay only in
    the document with the smallest `key`, with all their copies there. Other lines are
    never touched. A null text stays null and, like an empty one, counts as one line. Rows
    with a null key keep their text and do not count as holders; rows that share a key
    count as one document. `largest_filter` (bytes) bounds the filter that is sent to the
    tasks: a fuller filter only lets more lines through to the exact check.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    hashed = _hash_lines(docs, text, shortest).checkpoint()
    lines = hashed.agg(F.sum("n")).first()[0] or 0
    twice = TwiceSeen(hashed, lines, bits_per_line, largest_filter)
    suspects = _suspects(docs, key, text, shortest, twice).checkpoint()
    repeated = (suspects.groupBy("line").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                .where("first < last").select("line", "first"))
    owner, lost = unused("_owner", docs.columns), unused("_lost", docs.columns)
    dropped = (spread_join(suspects, repeated, "line", by="key").where("key > first")
               .groupBy(F.col("key").alias(owner)).agg(F.collect_set("line").alias(lost)))

    def start():
        def run(texts: pa.Array, drops: pa.Array) -> list:
            kept, before, gone = [], [], []
            for value, gone_lines in zip(texts.to_pylist(), drops.to_pylist(), strict=True):
                n = left = 1 + (value or "").count("\n")
                if gone_lines:
                    gone_lines = set(gone_lines)
                    stay = [line for line, k in zip(value.split("\n"), line_keys(value, shortest), strict=True)
                            if k is None or digest(k) not in gone_lines]
                    value, left = "\n".join(stay), len(stay)
                kept.append(value)
                before.append(n)
                gone.append(n - left)
            return [kept, before, gone]

        return run

    joined = docs.join(dropped, docs[key].cast("bigint") == dropped[owner], "left")
    return add_columns(joined, [text, lost], f"`{text}` string, n_lines bigint, n_dropped bigint", start,
                       keep=docs.columns)
