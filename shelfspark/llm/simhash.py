"""Near-duplicate documents by SimHash fingerprints, compared at anchor points.

The anchors are the words of a covering code: every fingerprint has an anchor within the
code's covering radius, its home. A fingerprint is also replicated to every anchor that can
be the home of a fingerprint within the distance threshold. Two similar fingerprints
therefore meet at an anchor, and only fingerprints that share one are compared.

The 64 bits are cut into three fields. Of two fingerprints that differ in at most 4 bits,
some field differs in at most one, so each field has anchors of its own with a threshold of
one bit. A field's code is the Hamming code on its first 15 bits, which covers them with
radius 1, next to its remaining bits as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import add_columns
from shelfspark.llm.components import smallest_reachable
from shelfspark.session import checkpoint_dir

SEED = 42
HAMMING = 15


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of the text's word shingles; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A bit is set
    when more than half of the shingle hashes have it set; repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[begin:begin + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fields(threshold: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fields: enough that some field differs in at most one bit."""
    count = threshold // 2 + 1
    borders = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(borders[:-1], borders[1:], strict=True)]


def _home(values: np.ndarray) -> np.ndarray:
    """The nearest code word: corrects the one bit by which the first 15 bits leave the Hamming code."""
    low = values & np.uint64((1 << HAMMING) - 1)
    syndrome = np.zeros(len(values), np.uint64)
    for check in range(4):
        mask = sum(1 << (bit - 1) for bit in range(1, HAMMING + 1) if bit >> check & 1)
        syndrome |= (np.bitwise_count(low & np.uint64(mask)).astype(np.uint64) & np.uint64(1)) << np.uint64(check)
    return values ^ ((np.uint64(1) << syndrome) >> np.uint64(1))


def anchors(prints: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor that each fingerprint is replicated to."""
    rows, found = [], []
    for number, (first, width) in enumerate(fields(threshold)):
        part = (prints >> np.uint64(first)) & np.uint64((1 << width) - 1)
        near = np.stack([_home(part), *(_home(part ^ np.uint64(1 << bit)) for bit in range(width))], axis=1)
        near.sort(axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        found.append(near[row, column] | np.uint64(number << 58))
    return np.concatenate(rows), np.concatenate(found)


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member of each item's component, for items 0..size-1 and links left-right."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[left], root[right])
        before = root.copy()
        for side in (left, right):
            np.minimum.at(root, before[side], least)
            np.minimum.at(root, side, least)
        root = root[root]
        if (root == before).all():
            return root


def links_at_anchors(anchor: np.ndarray, prints: np.ndarray, threshold: int, crowded: int = 64) -> np.ndarray:
    """Link the similar fingerprints at each anchor; `anchor` is sorted.

    Returns for every row the first row of its group at that anchor, so a group of n rows
    has n - 1 links, not one for each pair.
    """
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    sizes = np.diff(np.append(first, len(anchor)))
    root = np.arange(len(anchor))
    # Anchors with few fingerprints are all handled together: row i against row i + distance.
    small = np.repeat(np.where(sizes <= crowded, sizes, 0), sizes)
    place = root - np.repeat(first, sizes)
    left, right = [], []
    for distance in range(1, min(crowded, int(sizes.max(initial=0)))):
        at = np.flatnonzero(place + distance < small)
        near = at[np.bitwise_count(prints[at] ^ prints[at + distance]) <= threshold]
        left.append(near)
        right.append(near + distance)
    if left and sum(map(len, left)):
        root = _roots(len(anchor), np.concatenate(left), np.concatenate(right))
    # At a crowded anchor a group grows from one member: all rows near a member leave the rest.
    for begin, size in zip(first[sizes > crowded].tolist(), sizes[sizes > crowded].tolist(), strict=True):
        rest = np.arange(begin, begin + size)
        while len(rest):
            head, rest = rest[0], rest[1:]
            members = [head]
            while members and len(rest):
                near = np.bitwise_count(prints[rest] ^ prints[members.pop()]) <= threshold
                if near.any():
                    members += rest[near].tolist()
                    root[rest[near]] = head
                    rest = rest[~near]
    return root


def _similar(nodes: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) that connect all nodes (node, print) within the threshold of each other."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, anchor = anchors(batch.column("print").to_numpy().view(np.uint64), threshold)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), *batch.take(pa.array(row)).columns],
                                             names=["anchor", *batch.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def link(table: pa.Table) -> pa.RecordBatch:
            anchor, node, prints = (table.column(c).to_numpy() for c in ("anchor", "node", "print"))
            root = links_at_anchors(anchor, prints.view(np.uint64), threshold)
            at = np.flatnonzero(root != np.arange(len(root)))
            pairs = np.unique(np.stack([node[at], node[root[at]]], axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:  # sorted by anchor; an anchor's rows may go on in the next batch
            if not batch.num_rows:
                continue
            anchor = batch.column("anchor").to_numpy()
            border = int(np.searchsorted(anchor, anchor[-1]))
            if border or (waiting and waiting[-1].column("anchor")[-1].as_py() != anchor[0]):
                if not border:
                    yield link(pa.Table.from_batches(waiting))
                else:
                    yield link(pa.Table.from_batches([*waiting, batch.slice(0, border)]))
                waiting = []
            waiting.append(batch.slice(border))
        if waiting:
            yield link(pa.Table.from_batches(waiting))

    spread = nodes.mapInArrow(replicate, "anchor bigint, node bigint, print bigint")
    return (spread.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    threshold: int = 4) -> DataFrame:
    """Per document: key, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most `threshold` bits are linked, and
    `component_id` is the smallest key that links lead to. Texts without words, null ones
    included, share the fingerprint 0. Rows without a key get a fingerprint but no component
    and link nothing; rows that share a key are fingerprinted each.
    """
    checkpoint_dir(docs.sparkSession)

    def start():
        return lambda texts: [np.array([fingerprint(v, shingle) for v in texts.to_pylist()], np.uint64).view(np.int64)]

    prints = add_columns(docs.select(F.col(key).cast("bigint").alias("node"), F.col(text).alias("text")), ["text"],
                         "print bigint", start, keep=["node"]).checkpoint()
    # Equal fingerprints are one node, named by their smallest key.
    nodes = prints.where("node is not null").groupBy("print").agg(F.min("node").alias("node")).select("node", "print")
    groups = smallest_reachable(_similar(nodes, threshold))
    named = (nodes.join(groups, "node", "left")
             .select("print", F.coalesce("component", "node").alias("component")))
    return (prints.join(named, "print", "left")
            .select(F.col("node").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    F.when(F.col("node").isNotNull(), F.col("component")).alias("component_id")))
