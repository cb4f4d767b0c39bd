"""Byte-level BPE encoding and decoding of whole document tables.

Each task treats the words of its documents as one corpus. Every distinct word is
stored once as a run of byte tokens, and an inverted index maps each mergeable token
pair, named by its rank, to the word positions that hold it. The merges are then
replayed in rank order: the positions listed for a rank are merged together, and only
the pairs that touch a merged token are looked up again and added to the index. A
document's ids are the tokens of its words, joined.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm.batches import add_columns

# The published split pattern of this vocabulary family.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space as the pattern's \s means it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The same split without a look inside runs of non-space characters: no match of SPLIT
# crosses the border of such a piece, so each distinct piece needs to be split once.
PIECE = f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
NONE = np.iinfo(np.int32).max
# Texts whose words are merged together: the more, the fewer times the merges are replayed.
TEXTS = 10_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ranks of a vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeTable:
    """Which pairs of tokens merge, and into what. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted((ranks[token[:i]] * self.size + ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.keys = np.array([key for key, _ in pairs] or [-1], np.int64)
        self.merged = np.array([rank for _, rank in pairs] or [NONE], np.int32)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, NONE where the two tokens do not merge."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.merged[at], NONE)

    def merge_one(self, word: bytes) -> list[int]:
        """Merge one word on its own, always the pair of lowest rank and of those the leftmost."""
        parts = [word[i:i + 1] for i in range(len(word))]
        following = [*range(1, len(parts)), -1]
        before = list(range(-1, len(parts) - 1))
        rank = self.ranks.get
        heap = [(r, i, 2) for i, (a, b) in enumerate(pairwise(parts)) if (r := rank(a + b)) is not None]
        heapify(heap)
        while heap:
            r, i, length = heappop(heap)
            j = following[i]
            if not parts[i] or j < 0 or len(parts[i]) + len(parts[j]) != length or rank(parts[i] + parts[j]) != r:
                continue
            parts[i], parts[j] = parts[i] + parts[j], b""
            following[i] = k = following[j]
            if k >= 0:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b >= 0 and (r := rank(parts[a] + parts[b])) is not None:
                    heappush(heap, (r, a, len(parts[a]) + len(parts[b])))
        return [self.ranks[p] for p in parts if p]

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words at once: all token ids in order, and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        text = np.frombuffer(b"".join(words), np.uint8)
        n = len(text)
        ids = np.append(self.of_byte[text], -1)
        # Neighbours within a word; n stands for "none".
        following, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        filled = lengths > 0
        following[ends[filled] - 1], before[(ends - lengths)[filled]], following[n], before[n] = n, n, n, n
        pair = np.full(n + 1, NONE, np.int32)
        inner = np.flatnonzero(following[:n] < n).astype(np.int32)
        pair[inner] = self.lookup(ids[inner], ids[inner + 1])

        # The inverted index. Positions known from the start are one sorted array with a
        # slice per rank; positions found later are lists.
        known = inner[pair[inner] < NONE]
        known = known[np.argsort(pair[known], kind="stable")]
        present, first = np.unique(pair[known], return_index=True)
        slices = dict(zip(present.tolist(), pairwise([*first.tolist(), len(known)]), strict=True))
        later: dict[int, list[int]] = defaultdict(list)
        heap = present.tolist()
        out_of_order: list[np.ndarray] = []
        while heap:
            rank = heappop(heap)
            lo, hi = slices.pop(rank, (0, 0))
            at = known[lo:hi]
            if more := later.pop(rank, None):
                at = np.unique(np.concatenate([at, np.array(more, np.int32)]))
            at = at[pair[at] == rank]
            if not len(at):
                continue
            chained = following[at[:-1]] == at[1:]
            if chained.any():  # in a run such as "aaaa" every second pair merges, from the left
                place = np.arange(len(at))
                run_start = np.maximum.accumulate(np.where(np.append(False, chained), 0, place))
                at = at[(place - run_start) % 2 == 0]
            right = following[at]
            after = following[right]
            following[at], before[after], before[n] = after, at, n
            ids[at], ids[right], pair[right] = rank, -1, NONE
            touched = np.concatenate([before[at], at])
            touched = touched[(touched < n) & (following[touched] < n)]
            pair[at] = NONE
            new = self.lookup(ids[touched], ids[following[touched]])
            pair[touched] = new
            merges = new < NONE
            new, touched = new[merges], touched[merges]
            if len(new) and new.min() < rank:
                out_of_order.append(touched[new < rank])
            for r, i in zip(new.tolist(), touched.tolist(), strict=True):
                if r not in later and r not in slices:
                    heappush(heap, r)
                later[r].append(i)
        alive = ids[:n] >= 0
        counts = np.diff(np.append(0, np.append(0, np.cumsum(alive))[ends]))
        ids = ids[:n][alive]
        if out_of_order:
            # A merge gave rise to a pair of lower rank, so merging all positions of a rank
            # together may differ from merging one pair at a time. Such words are redone alone.
            redo = np.unique(np.searchsorted(ends, np.concatenate(out_of_order), side="right"))
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for w in redo.tolist():
                parts[w] = np.array(self.merge_one(words[w]), ids.dtype)
                counts[w] = len(parts[w])
            ids = np.concatenate(parts)
        return ids, counts


class _Codes(dict):
    """Numbers pieces of text in the order they are first seen."""

    def __missing__(self, piece: str) -> int:
        self[piece] = code = len(self)
        return code


class Codec:
    """Encodes lists of texts, remembering the pieces already merged.

    `remembered` and `at_once` only bound memory: the record is emptied when it holds more
    pieces, which are then merged again, and so many words are merged together.
    """

    def __init__(self, table: MergeTable, remembered: int = 400_000, at_once: int = 100_000):
        self.table, self.remembered, self.at_once = table, remembered, at_once
        self.pieces, self.words = re.compile(PIECE).findall, regex.compile(SPLIT).findall
        self.codes, self.encoded = _Codes(), []

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        if len(self.codes) > self.remembered:
            self.codes, self.encoded = _Codes(), []
        code = self.codes.__getitem__
        numbered = [np.fromiter(map(code, self.pieces(text or "")), np.int32) for text in texts]
        if len(self.codes) > len(self.encoded):
            self._merge(list(self.codes)[len(self.encoded):])
        piece = self.encoded.__getitem__
        return [b"".join(map(piece, codes.tolist())) for codes in numbered]

    def _merge(self, pieces: list[str]) -> None:
        numbers = _Codes()
        split = [[numbers[word] for word in self.words(piece)] for piece in pieces]
        words: list[bytes] = []
        for some in batched(numbers, self.at_once):
            ids, counts = self.table.replay([word.encode() for word in some])
            data = ids.astype("<u4").tobytes()
            words += [data[a:b] for a, b in pairwise([0, *(4 * np.cumsum(counts)).tolist()])]
        self.encoded += [b"".join([words[number] for number in piece]) for piece in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.table.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _shared_codec(spark: SparkSession, vocabulary: str) -> Callable[[], Codec]:
    """A function that gives tasks their codec. The ranks are broadcast: a vocabulary file bounds their size.

    A Python worker keeps its copy of the broadcast between tasks, and in it the codec
    with the pieces it has merged so far.
    """
    shared = spark.sparkContext.broadcast({"ranks": read_ranks(vocabulary)})

    def codec() -> Codec:
        kept = shared.value
        if "codec" not in kept:
            kept["codec"] = Codec(MergeTable(kept["ranks"]))
        return kept["codec"]

    return codec


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Append `token_ids` (array of int) and `n_tokens` to every row.

    `vocabulary` is the path of a rank file that the driver can open. A null or empty
    text has no tokens. Repeated rows are encoded alike; an empty table stays empty.
    Special tokens are never produced: their strings are ordinary text.
    """
    shared_codec = _shared_codec(docs.sparkSession, vocabulary)

    def start():
        codec = shared_codec()

        def run(texts: pa.Array) -> list:
            rows = codec.encode(texts.to_pylist())
            counts = np.fromiter((len(r) // 4 for r in rows), np.int64, len(rows))
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            values = np.frombuffer(b"".join(rows), "<i4")
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), counts]

        return run

    return add_columns(docs, [text], "token_ids array<int>, n_tokens bigint", start, at_once=TEXTS)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """Append `decoded`, the text that the ids of each row stand for; null ids give a null text.

    Ids cut out of a longer sequence may split a character; such bytes become U+FFFD.
    """
    shared_codec = _shared_codec(encoded.sparkSession, vocabulary)

    def start():
        codec = shared_codec()
        return lambda rows: [[None if r is None else codec.decode(np.array(r, "<u4").tobytes()).decode(errors="replace")
                              for r in rows.to_pylist()]]

    return add_columns(encoded, [ids], "decoded string", start)


def round_trip_digests(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both per row.

    Returns the key, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (of the decoded bytes). Null counts as empty text.
    """
    shared_codec = _shared_codec(docs.sparkSession, vocabulary)

    def start():
        codec = shared_codec()

        def run(texts: pa.Array) -> list:
            rows = codec.encode(texts.to_pylist())
            return [[len(r) // 4 for r in rows], [hashlib.sha256(r).hexdigest() for r in rows],
                    [hashlib.sha256(codec.decode(r)).hexdigest() for r in rows]]

        return run

    return add_columns(docs, [text], "n_tokens bigint, ids_sha256 string, decoded_sha256 string", start, keep=[key],
                       at_once=TEXTS)
