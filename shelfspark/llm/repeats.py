"""Remove long passages that an earlier document holds, byte by byte.

A byte goes if some string of `least` bytes around it also starts in a document with a smaller id. Comparing the
suffixes of all texts would sort every position of the corpus, so positions are sorted in three rounds, each with far fewer strings:

* Neighbouring positions are taken together as long as the strings of `least` bytes that start there have the same
  smallest hash of a short substring. Equal passages are cut alike, so most repeats are found as whole pieces.
* Pieces whose hash only one document has are skipped. Tasks sort the others into runs, which are sent without the bytes that
  neighbours share to the task for their range, and merged there.
* Of equal pieces, the one in the document with the smallest id stays, and the others are removed. What stays is cut finer in the next
  round, by longer substrings and at last into single positions, since pieces that differ may still share strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import add_columns, by_size, unused
from shelfspark.llm.sorted_runs import merge_runs, read_run, sort_strings
from shelfspark.llm.twice_seen import HASHES, TwiceSeen, by_segment
from shelfspark.session import checkpoint_dir

OWNER = np.dtype([("doc", "<i8"), ("tag", "<i4"), ("at", "<i8")])
SPAN = np.dtype([("doc", "<i8"), ("tag", "<i4"), ("begin", "<i8"), ("end", "<i8")])
BLOCK = "part int, shared binary, sizes binary, tails binary, owners binary, gone binary"
#: Strings that a task sorts at once.
RUN = 300_000
#: Strings of a block that are cut at once; the hashes of their positions take many times their own bytes.
SLICE = 4096

_BYTES = np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def pack(rows: np.ndarray) -> bytes:
    """Records as compressed columns."""
    return zstandard.compress(b"".join(np.ascontiguousarray(rows[name]).tobytes() for name in rows.dtype.names))


def unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    raw = zstandard.decompress(data)
    rows, at = np.empty(len(raw) // kind.itemsize, kind), 0
    for name in kind.names:
        rows[name] = np.frombuffer(raw, kind[name], len(rows), at)
        at += len(rows) * kind[name].itemsize
    return rows


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` bytes from every position, put together from hashes of 1, 2, 4, ... bytes."""
    power, size, done, found = _BYTES[data], 1, 0, None
    while True:
        if length & size:
            n = len(data) - done - size + 1
            found = power if found is None else found[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + power[done:done + n]
            done += size
        if done == length:
            break
        power = power[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
        size *= 2
    found = found * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def cut(data: np.ndarray, borders: np.ndarray, least: int, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of the texts in `data`: first position, number of positions, and the hash they have in common.

    A position stands for the `least` bytes from there; its hash depends on nothing else.
    """
    if len(data) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    common = np.zeros(len(data) - least + 1, np.uint64)
    for length in lengths:
        # The smallest of many hashes starts with zeros; the product spreads them over all values again.
        common = (common + smallest_in_windows(substring_hashes(data, length), least - length + 1)) * np.uint64(_BASE)
    valid = np.ones(len(common), bool)
    for begin, end in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        valid[max(begin, end - least + 1):end] = False
    opens = valid.copy()
    opens[1:] &= (common[1:] != common[:-1]) | ~valid[:-1]
    closes = valid.copy()
    closes[:-1] &= opens[1:] | ~valid[1:]
    at = np.flatnonzero(opens)
    count = np.flatnonzero(closes) - at + 1
    # Text that repeats itself can keep one hash for long; such pieces are cut evenly.
    most = least - lengths[-1] + 1
    parts = -(-count // most)
    piece = np.repeat(np.arange(len(at)), parts)
    skipped = (np.arange(len(piece)) - np.repeat(np.cumsum(parts) - parts, parts)) * most
    at = at[piece] + skipped
    return at, np.minimum(most, count[piece] - skipped), common[at]


Source = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, borders and owners of the texts in batches of (doc, tag, text)."""
    for batch in by_size(batches, 2, 256 << 10):  # small enough for a processor's cache
        texts = batch.column(2).cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        owners = np.zeros(len(texts), OWNER)
        owners["doc"], owners["tag"] = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        yield np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0], owners


def from_blocks(batches: Iterator[pa.RecordBatch], share: float = 1.0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, borders and owners of the strings in blocks, or of a random `share` of them, a few thousand at a time."""
    for batch in batches:
        for _, shared, sizes, tails, owners, _ in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            strings = (string for _, string in read_run(shared, sizes, zstandard.decompress(tails)))
            sizes, owners = np.frombuffer(sizes, np.uint8), unpack(owners, OWNER)
            chosen = np.random.default_rng(len(sizes)).random(len(sizes)) < share
            for at in range(0, len(sizes), SLICE):
                some = chosen[at:at + SLICE]
                data = b"".join(compress(islice(strings, len(some)), some.tolist()))
                yield (np.frombuffer(data, np.uint8), np.append(0, np.cumsum(sizes[at:at + SLICE][some], dtype=np.int64)),
                       owners[at:at + SLICE][some])


def _hash_pieces(table: DataFrame, source: Source, least: int, lengths: tuple[int, ...]) -> DataFrame:
    """The hashes of all pieces, and those that several documents of a batch share."""

    def send(waiting: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, doc = (np.concatenate(column) for column in zip(*waiting, strict=True))
        order = np.lexsort((doc, hashes))
        hashes, doc = hashes[order], doc[order]
        new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
        again = hashes[1:][~new[1:] & (doc[1:] != doc[:-1])]
        return by_segment(hashes[new], np.unique(again))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for data, borders, owners in source(batches):
            at, _, hashes = cut(data, borders, least, lengths)
            waiting.append((hashes, owners["doc"][np.searchsorted(borders, at, "right") - 1]))
            count += len(at)
            if count >= RUN:
                yield send(waiting)
                waiting, count = [], 0
        if count:
            yield send(waiting)

    return table.mapInArrow(run, HASHES)


def _join_spans(spans: np.ndarray) -> np.ndarray:
    """Put overlapping spans of a text together."""
    spans = spans[np.lexsort((spans["begin"], spans["tag"], spans["doc"]))]
    if not len(spans):
        return spans
    ends = spans["end"]
    new = np.append(True, (spans["doc"][1:] != spans["doc"][:-1]) | (spans["tag"][1:] != spans["tag"][:-1]) | (spans["begin"][1:] > ends[:-1]))
    joined = spans[new].copy()
    joined["end"] = np.maximum.reduceat(ends, np.flatnonzero(new))
    return joined


def _spans(owners: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    spans = np.zeros(len(owners), SPAN)
    spans["doc"], spans["tag"], spans["begin"], spans["end"] = owners["doc"], owners["tag"], owners["at"], owners["at"] + sizes
    return _join_spans(spans)


def _first_holders(shared: np.ndarray, sizes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted strings stand in the document with the smallest id among those with an equal string.

    Also how many bytes each of these then shares with the one before.
    """
    new = np.append(True, (shared[1:] < sizes[1:]) | (sizes[1:] != sizes[:-1]))[:len(doc)]
    if not len(doc):
        return new, shared
    group = np.cumsum(new) - 1
    stay = doc == np.minimum.reduceat(doc, np.flatnonzero(new))[group]
    opens = np.append(True, np.diff(group[stay]) > 0)
    return stay, np.where(opens, shared[new][group[stay]], sizes[stay])


def _block(part: int, shared: np.ndarray, sizes: np.ndarray, tails: bytes, owners: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    values = [shared.astype(np.uint8).tobytes(), sizes.astype(np.uint8).tobytes(), zstandard.compress(tails), pack(owners), pack(gone)]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([v], pa.binary()) for v in values)],
                                      names=["part", "shared", "sizes", "tails", "owners", "gone"])


def _sorted_runs(table: DataFrame, source: Source, least: int, lengths: tuple[int, ...], repeated: TwiceSeen,
                 limits: list[bytes]) -> DataFrame:
    """Blocks of sorted pieces that several documents may hold, each for one range of strings."""
    width = 2 * least - lengths[-1]

    def sort(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], number: int) -> Iterator[pa.RecordBatch]:
        rows, sizes, owners = (np.concatenate(column) for column in zip(*parts, strict=True))
        order, shared = sort_strings(rows, owners["doc"])
        rows, sizes, owners = rows[order], sizes[order], owners[order]
        shared = np.minimum(shared, np.minimum(sizes, np.append(0, sizes[:-1])))
        stay, shared = _first_holders(shared, sizes, owners["doc"])
        gone = _spans(owners[~stay], sizes[~stay])
        rows, sizes, owners = rows[stay], sizes[stay], owners[stay]
        padded = np.array([limit.ljust(width + 1, b"\0") for limit in limits], f"S{width + 1}")
        cuts = [0, *np.searchsorted(rows.view(f"S{width + 1}").ravel(), padded).tolist(), len(rows)]
        places = np.arange(width + 1)
        for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            mine = part == number % len(cuts[1:])
            if a < b or (mine and len(gone)):
                same = shared[a:b].copy()
                same[:1] = 0
                tails = rows[a:b][(places >= same[:, None]) & (places < sizes[a:b, None])].tobytes()
                yield _block(part, same, sizes[a:b], tails, owners[a:b], gone if mine else gone[:0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count, number = [], 0, TaskContext.get().partitionId()
        for data, borders, owners in source(batches):
            at, positions, hashes = cut(data, borders, least, lengths)
            held = repeated.holds(hashes)
            at, sizes = at[held], positions[held] + least - 1
            strings = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
            for some in np.array_split(np.arange(len(at)), len(at) // RUN + 1):
                # A string's length follows it, so that strings differing in zero bytes at the end stay apart.
                rows = np.column_stack([strings[at[some]], sizes[some].astype(np.uint8)])
                rows[:, :width][np.arange(width) >= sizes[some, None]] = 0
                text = np.searchsorted(borders, at[some], "right") - 1
                found = owners[text].copy()
                found["at"] += at[some] - borders[text]
                waiting.append((rows, sizes[some], found))
                count += len(some)
                if count >= RUN:
                    yield from sort(waiting, number)
                    waiting, count, number = [], 0, number + 1
        if count:
            yield from sort(waiting, number)

    return table.mapInArrow(run, BLOCK)


def _merge(runs: DataFrame, parts: int) -> DataFrame:
    """Merge the runs of every range: a block of the strings that stay, and the spans of the others."""

    def merge(part: int, blocks: list[tuple]) -> pa.RecordBatch:
        sizes = [np.frombuffer(block[1], np.uint8) for block in blocks]
        starts = (np.cumsum([len(s) for s in sizes]) - [len(s) for s in sizes]).tolist()
        order, shared, strings = [], [], []
        for same, run, string in merge_runs([read_run(block[0], block[1], zstandard.decompress(block[2])) for block in blocks]):
            order.append(starts[run])
            starts[run] += 1
            shared.append(same)
            strings.append(string)
        order, shared = np.array(order, np.int64), np.array(shared, np.int64)
        owners = np.concatenate([unpack(block[3], OWNER) for block in blocks])[order]
        sizes = np.concatenate(sizes)[order].astype(np.int64)
        stay, shared = _first_holders(shared, sizes, owners["doc"])
        gone = np.concatenate([_spans(owners[~stay], sizes[~stay]), *(unpack(block[4], SPAN) for block in blocks)])
        tails = b"".join([strings[i][same:] for i, same in zip(np.flatnonzero(stay).tolist(), shared.tolist(), strict=True)])
        return _block(part, shared, sizes[stay], tails, owners[stay], gone)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, blocks = None, []
        for batch in batches:
            for part, *block in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if part != current and blocks:
                    yield merge(current, blocks)
                    blocks = []
                current = part
                blocks.append(block)
        if blocks:
            yield merge(current, blocks)

    return runs.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(run, BLOCK)


def _limits(sample: DataFrame, source: Source, least: int, lengths: tuple[int, ...], repeated: TwiceSeen, share: float,
            parts: int) -> list[bytes]:
    """Strings that cut the order of the pieces that several documents may hold into about equal ranges.

    They come from a `share` of the pieces in `sample`. Equal pieces count once there, as they do in every run.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = np.random.default_rng(TaskContext.get().partitionId())
        for data, borders, owners in source(batches):
            at, positions, hashes = cut(data, borders, least, lengths)
            chosen = np.flatnonzero(chance.random(len(at)) < share)
            chosen = chosen[repeated.holds(hashes[chosen])]
            ends = at[chosen] + positions[chosen] + least - 1
            strings = [data[a:b].tobytes() for a, b in zip(at[chosen].tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(strings, pa.binary())], names=["string"])

    strings = sorted({bytes(row["string"]) for row in sample.mapInArrow(run, "string binary").collect()})
    return sorted({strings[i * len(strings) // parts] for i in range(1, parts)}) if strings else []


def repeated_spans(docs: DataFrame, key: str, text: str, tag: Column, least: int, largest_filter: int) -> DataFrame:
    """(doc, tag, begin, end): spans of bytes, some overlapping, that documents with a smaller id hold.

    `tag` is a hash of the text that tells rows with one id apart, or 0 where no two rows share an id.
    """
    texts = docs.select(docs[key].cast("bigint").alias("doc"), tag.alias("tag"), docs[text].alias("text")).where(
        F.col("doc").isNotNull() & (F.octet_length("text") >= least))
    size = texts.agg(F.count("doc").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    total = size["bytes"] or 0
    parts = max(8, total // (8 << 20))
    table, source, expected, spans = texts, from_texts, total // 12, []
    # Ranges are chosen from about 50 pieces each, taken from one text or string in fifty, or from all if they are few.
    some = min(1.0, max(0.02, 2000 / max(size["rows"], 1)))
    sample, chosen = texts.sample(some, 7), from_texts
    for lengths in (least * 12 // 25,), (least * 12 // 25, least * 4 // 5), (least,):
        repeated = TwiceSeen(_hash_pieces(table, source, least, lengths), expected, bits=8, largest=largest_filter)
        limits = _limits(sample, chosen, least, lengths, repeated, min(1.0, 50 * parts / max(expected, 1) / some), parts)
        table = _merge(_sorted_runs(table, source, least, lengths, repeated, limits), parts).checkpoint()
        repeated.bits.destroy()
        source, sample, chosen = from_blocks, table, partial(from_blocks, share=some)
        expected = (table.agg(F.sum(F.length("sizes"))).first()[0] or 0) * 5
        spans.append(table.select("gone"))

    def spans_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gone in batch.column(0).to_pylist():
                found = unpack(gone, SPAN)
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(found[name])) for name in SPAN.names], names=SPAN.names)

    return (spans[0].union(spans[1]).union(spans[2])).mapInArrow(spans_of, "doc bigint, tag int, begin bigint, end bigint")


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 50,
                           largest_filter: int = 64 << 20) -> DataFrame:
    """Append `kept` (the remaining bytes), `n_bytes`, `n_removed` and `n_spans` (removed runs) to the documents.

    A byte is removed if a string of `least` bytes that covers it also starts in a document with a smaller `key`. Strings are judged
    on the texts as given, not on what is left of them. Matches never cross documents. Null and empty texts have no bytes. Rows
    that share a key are never removed for each other; rows with a null key stay whole and remove nothing.
    `kept` is binary, as a cut can fall inside a character. `least` is at least 5 and at most 125 bytes.
    """
    checkpoint_dir(docs.sparkSession)
    shared = docs.groupBy(docs[key]).agg(F.count(F.lit(1)).alias("rows")).where((F.col("rows") > 1) & docs[key].isNotNull())
    tag = F.lit(0) if shared.isEmpty() else F.hash(docs[text])
    spans = repeated_spans(docs, key, text, tag, least, largest_filter)
    doc, mark, found = (unused(name, docs.columns) for name in ("_doc", "_tag", "_spans"))
    # Dealt by document alone, as the join wants them.
    removed = spans.repartition("doc").groupBy(F.col("doc").alias(doc), F.col("tag").alias(mark)).agg(F.collect_list(F.struct("begin", "end")).alias(found))
    joined = docs.join(removed, (docs[key].cast("bigint") == removed[doc]) & (tag == removed[mark]), "left")

    def start():
        def run(texts: pa.Array, lists: pa.Array) -> list:
            kept, sizes, gone, runs = [], [], [], []
            for value, spans in zip(texts.cast(pa.large_binary()), lists, strict=True):
                value, left, at, count = value.as_py() or b"", [], 0, 0
                if spans.is_valid:
                    begins, ends = (spans.values.field(i).to_numpy() for i in range(2))
                    order = np.argsort(begins)
                    for begin, end in zip(begins[order].tolist(), ends[order].tolist(), strict=True):
                        if begin > at or not count:
                            left.append(value[at:begin])
                            count += 1
                        at = max(at, end)
                left.append(value[at:])
                kept.append(b"".join(left))
                sizes.append(len(value))
                gone.append(len(value) - len(kept[-1]))
                runs.append(count)
            return [kept, sizes, gone, runs]

        return run

    return add_columns(joined, [text, found], "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint", start, keep=docs.columns)
