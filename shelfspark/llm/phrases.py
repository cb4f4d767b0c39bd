"""Phrases of several words that occur together more often than their parts suggest.

Every word opens a window with the words that follow it in its piece of text, padded at the end.
Only these longest windows are counted; ROLLUP sums them over ever shorter prefixes, which gives
the counts of all shorter phrases and of single words. Most windows of a large corpus are seen once, so
a first pass counts short hashes of all phrases, and the second pass pads a window from the point where its
phrase cannot reach the wanted count. Hashes that clash only let a rare phrase through, so counts that matter stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.batches import by_size
from shelfspark.session import checkpoint_dir

UNKNOWN = "und"
BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
#: Hashes that a task sorts at once, and about as many as a segment of them may hold.
HASHES = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_IS_WORD = ~(_IS_BREAK | np.isin(np.arange(256), list(BLANKS)))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of the texts, the number of the piece that each stands in, and the number of its text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    borders = offsets - offsets[0]
    inside = _IS_WORD[data]
    opens, ends = inside.copy(), np.flatnonzero(_IS_BREAK[data])
    opens[1:] &= ~inside[:-1]
    starts = borders[:-1][borders[:-1] < borders[1:]]
    opens[starts] = inside[starts]
    at = np.flatnonzero(opens)
    text = np.searchsorted(borders, at, "right") - 1
    letters = _LOWER[data[inside]]
    # Without the characters between them, words lie side by side.
    bounds = np.append(np.cumsum(inside)[at] - 1, len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return words.dictionary_encode(), np.searchsorted(ends, at) + text, text


def windows(words: np.ndarray, piece: np.ndarray, longest: int) -> list[np.ndarray]:
    """Columns with each word and those after it in its piece; -1 where the piece has ended."""
    columns = [words]
    for lead in range(1, longest):
        column = np.full(len(words), -1, np.int64)
        same = piece[lead:] == piece[:-lead]
        column[:-lead][same] = words[lead:][same]
        columns.append(column)
    return columns


def _prefix_hashes(columns: list[np.ndarray], words: pa.Array, group: np.ndarray) -> Iterator[np.ndarray]:
    """For every prefix of the windows, from one word to all, a 64-bit hash of it and its group."""
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(word) for word in words.to_pylist()), np.uint64, len(words))
    state = group
    for column in columns:
        state = (state ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
        yield state


def _groups(values: pa.Array) -> tuple[list[str], np.ndarray]:
    encoded = values.fill_null(UNKNOWN).dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _read(batch: pa.RecordBatch, longest: int):
    """Group names, and per window its group, word columns and a hash for each prefix."""
    names, rows = _groups(batch.column(0))
    encoded, piece, text = split_words(batch.column(1))
    columns = windows(encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), piece, longest)
    group = rows[text]
    seeds = np.array([xxhash.xxh3_64_intdigest(name.encode()) for name in names], np.uint64)
    return names, group, encoded.dictionary, columns, _prefix_hashes(columns, encoded.dictionary, seeds[group])


def _reachable(texts: DataFrame, longest: int, least: int, cells: int, expected: int) -> np.ndarray:
    """A bit per cell, set if a phrase whose hash falls into the cell occurs `least` times.

    The `expected` number of phrases decides how many segments the hashes are dealt to. A segment is known by a hash's first
    bits and counts by the next 32.
    """
    few = min(max((expected // HASHES).bit_length(), 6), cells.bit_length() - 4)
    ceiling = min(least, 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send(waiting: list[np.ndarray]) -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(waiting), return_counts=True)
            times = np.minimum(times, ceiling).astype(np.uint8)
            owner = found >> np.uint64(32)
            cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1).tolist(), len(found)]
            rest = found.astype(np.uint32)
            return pa.RecordBatch.from_arrays([
                pa.array(owner[cuts[:-1]].astype(np.int32)), pa.array([rest[a:b].tobytes() for a, b in pairwise(cuts)], pa.binary()),
                pa.array([pa.compress(times[a:b].tobytes(), "zstd", asbytes=True) for a, b in pairwise(cuts)], pa.binary())],
                names=["segment", "hashes", "times"])

        waiting, size = [], 0
        for batch in by_size(batches, 1, 1 << 20):
            *_, columns, hashes = _read(batch, longest)
            for column, prefix in zip(columns, hashes, strict=True):
                waiting.append(prefix[column >= 0] >> np.uint64(32 - few))
                size += len(waiting[-1])
            if size >= HASHES:
                yield send(waiting)
                waiting, size = [], 0
        if size:
            yield send(waiting)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def total(segment: int, parts: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
            hashes = np.concatenate([np.frombuffer(part, np.uint32) for part, _ in parts])
            times = np.concatenate([np.frombuffer(pa.decompress(packed, len(part) // 4, "zstd", asbytes=True), np.uint8)
                                    for part, packed in parts])
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            often = hashes[first][np.add.reduceat(times[order], first, dtype=np.int64) >= ceiling]
            bits = np.zeros(cells >> few, bool)
            bits[often.astype(np.uint64) * np.uint64(len(bits)) >> np.uint64(32)] = True
            return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])],
                                              names=["segment", "bits"])

        current, parts = None, []
        for batch in batches:
            for segment, *part in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if segment != current and parts:
                    yield total(current, parts)
                    parts = []
                current = segment
                parts.append(part)
        if parts:
            yield total(current, parts)

    found = np.zeros((1 << few, cells >> few >> 3), np.uint8)
    counted = texts.mapInArrow(count, "segment int, hashes binary, times binary").repartition("segment").sortWithinPartitions("segment")
    for segment, bits in counted.mapInArrow(add, "segment int, bits binary").collect():
        found[segment] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def _count_windows(texts: DataFrame, longest: int, cells: int, reachable: np.ndarray) -> DataFrame:
    """(lang, window, times): the windows of each batch, cut off where they can't reach the wanted count; null if nothing is left."""
    shared = texts.sparkSession.sparkContext.broadcast(reachable)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1, 1 << 20):
            langs, group, words, columns, hashes = _read(batch, longest)
            if not len(group):
                continue
            code, top, kept, padded = group, len(langs), np.ones(len(group), bool), []
            for column, prefix in zip(columns, hashes, strict=True):
                at = prefix >> np.uint64(65 - cells.bit_length())
                kept &= (shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                padded.append(np.where(kept, column, -1))
                if top * (len(words) + 1) >= 1 << 62:
                    seen, code = np.unique(code, return_inverse=True)
                    top = len(seen)
                code = code * (len(words) + 1) + padded[-1] + 1
                top *= len(words) + 1
            _, first, times = np.unique(code, return_index=True, return_counts=True)
            words = words.cast(pa.large_string()).cast(pa.string())
            found = [words.take(pa.array(column[first], mask=column[first] < 0)) for column in padded]
            # Arrow leaves out rows that hold only nulls.
            joined = pc.binary_join_element_wise(found[0].fill_null(""), *found[1:], " ", null_handling="skip")
            joined = pc.if_else(found[0].is_valid(), joined, None)
            yield pa.RecordBatch.from_arrays([pa.array(langs).take(pa.array(group[first])), joined, pa.array(times.astype(np.int64))],
                                             names=["lang", "window", "times"])

    return texts.mapInArrow(run, "lang string, window string, times bigint")


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, group: str = "lang", text: str = "text",
                  largest_sketch: int = 1 << 29) -> DataFrame:
    """(lang, size, phrase, times): phrases of 1 to `longest` words that occur `least` times in their language.

    Rows with size 0 and no phrase count all words of a language. Words are cut at blanks and tabs, in pieces that end at
    `.,;:!?` and line breaks, with A-Z in lower case; phrases never cross a piece. Texts without a language
    belong to `und`; null and empty texts have no words. The sketch of frequent phrases has one bit for about every word,
    and at most `largest_sketch`: a fuller one only lets more windows be counted in full.
    """
    texts = docs.select(docs[group].cast("string").alias("lang"), docs[text].alias("text")).where("text <> ''")
    words = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 4
    cells = min(max(1 << int(words).bit_length(), 1 << 16), largest_sketch)
    names = [f"w{i + 1}" for i in range(longest)]
    counted = (_count_windows(texts, longest, cells, _reachable(texts, longest, least, cells, words * longest))
               .groupBy("lang", "window").agg(F.sum("times").alias("times")).withColumn("words", F.split("window", " "))
               .select("lang", *(F.get("words", F.lit(i)).alias(name) for i, name in enumerate(names)), "times"))
    sums = counted.rollup("lang", *names).agg(F.sum("times").alias("times"), F.grouping_id().alias("summed"))
    # A grouping id has one bit per column that was summed over: 0 for whole windows, 1 for those without their last word...
    size = longest - F.bit_count("summed")
    last = F.get(F.array(F.lit(""), *names), F.col("size"))
    return (sums.withColumn("size", size).where("size >= 0").where(last.isNotNull() & ((F.col("size") == 0) | (F.col("times") >= least)))
            .select("lang", "size", F.when(F.col("size") > 0, F.concat_ws(" ", *names)).alias("phrase"), "times"))


def _key(phrase: Column) -> Column:
    """Language and phrase as one value; a phrase holds no tab."""
    return F.concat_ws("\t", "lang", phrase)


def _part(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, best: int = 2000, **columns) -> DataFrame:
    """The `best` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    A phrase of two or more words that occurs a times, at least `least`, is cut in two where its parts, with l and r occurrences,
    explain it best: where floor(10^6 a^2 / (l r)) is lowest, and leftmost among equal ones. That is its score. A phrase
    is left out if a longer one that holds it occurs at least `covered` percent as often. Ties go to
    the more frequent phrase, then to the first by its bytes. n counts all words of the language.
    """
    checkpoint_dir(docs.sparkSession)
    counted = count_phrases(docs, longest, least, **columns).checkpoint()
    known = counted.where("size > 0").select(_key(F.col("phrase")).alias("key"), "times")
    phrases = counted.where("size > 1").withColumn("words", F.split("phrase", " "))

    # Parts are cut from the phrase itself, so that joins need not carry its words as well.
    cuts = phrases.drop("words").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    for name, part in (("l", "substring_index(phrase, ' ', cut)"), ("r", "substring_index(phrase, ' ', cut - int(size))")):
        cuts = cuts.withColumn("key", _key(F.expr(part))).join(known.withColumnRenamed("times", name), "key").drop("key")
    whole = "decimal(38,0)"
    score = F.expr(f"(cast(times as {whole}) * cast(times as {whole}) * 1000000) div (cast(l as {whole}) * cast(r as {whole}))")
    scored = cuts.groupBy("lang", "phrase", F.col("times").alias("a")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))

    inner = (phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
             .groupBy(_key(_part(F.col("start"), F.col("length"))).alias("key")).agg(F.max("times").alias("longer")))
    kept = (scored.withColumn("key", _key(F.col("phrase"))).join(inner, "key", "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered))
            .select("lang", "phrase", "a", "low.l", "low.r", "low.score"))

    # The best of every share of a language first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    shares = Window.partitionBy("lang", "share").orderBy(*order)
    ranked = (kept.withColumn("share", share).withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= best)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best))
    totals = counted.where("size = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
