"""Find benchmark text inside training documents with a distributed positional inverted index.

The index is split by document: each task stores, for the documents it reads, the
positions of every token that the benchmark uses. A benchmark phrase is looked up by
taking the position list of its rarest token, shifting it by the token's place in the
phrase, and intersecting it with the shifted lists of the other tokens, rarest first.
Equal positions are exact phrase matches; positions that differ by a few words are
proximity matches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import add_columns

MATCHES = ["hit_words", "items", "near_items"]
# Words are runs of ASCII letters and digits and of any non-ASCII characters, in lower case.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case; null has none."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Phrases:
    """The benchmark's phrases: every run of `window` words of an item, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        self.terms: dict[bytes, int] = {}
        phrases: dict[tuple[int, ...], set[int | None]] = {}
        for item, text in items:
            codes = [self.terms.setdefault(word, len(self.terms)) for word in words(text)]
            for start in range(max(1, len(codes) - window + 1) if codes else 0):
                phrases.setdefault(tuple(codes[start:start + window]), set()).add(item)
        self.phrases, self.items = list(phrases), list(phrases.values())


class PositionIndex:
    """Token positions of a batch of documents, laid end to end with gaps that no phrase can bridge."""

    def __init__(self, texts: list[str | None], terms: dict[bytes, int], gap: int):
        found = [np.fromiter((terms.get(word, -1) for word in words(text)), np.int32) for text in texts]
        self.lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.cumsum(self.lengths + gap) - self.lengths
        self.end = int(self.starts[-1] + self.lengths[-1] + gap) if texts else 0
        codes = np.concatenate([*found, np.zeros(0, np.int32)])
        places = np.arange(len(codes)) + np.repeat(self.starts - np.cumsum(self.lengths) + self.lengths, self.lengths)
        known = codes >= 0
        codes, places = codes[known], places[known]
        self.places = places[np.argsort(codes, kind="stable")]
        self.counts = np.bincount(codes, minlength=len(terms))
        self.offsets = np.append(0, np.cumsum(self.counts))

    def postings(self, term: int) -> np.ndarray:
        return self.places[self.offsets[term]:self.offsets[term + 1]]

    def match(self, phrase: tuple[int, ...], slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions where the phrase starts, and whether each match is exact.

        In a match every token lies within `slack` words of its place in the phrase.
        """
        rarest = sorted(range(len(phrase)), key=lambda place: self.counts[phrase[place]])
        starts = self.postings(phrase[rarest[0]]) - rarest[0]
        exact = np.ones(len(starts), bool)
        for place in rarest[1:]:
            if not len(starts):
                break
            listed, wanted = self.postings(phrase[place]), starts + place
            near = np.searchsorted(listed, wanted - slack)
            same = np.searchsorted(listed, wanted)
            exact &= listed[np.minimum(same, len(listed) - 1)] == wanted
            close = listed[np.minimum(near, len(listed) - 1)]
            kept = (close >= wanted - slack) & (close <= wanted + slack)
            starts, exact = starts[kept], exact[kept]
        return starts, exact


def _search(index: PositionIndex, phrases: Phrases, slack: int) -> tuple[np.ndarray, dict, dict]:
    """Which positions lie in an exact match, and the items matched exactly or nearly, by document."""
    change = np.zeros(index.end + 1, np.int32)
    exact_items: dict[int, set] = {}
    near_items: dict[int, set] = {}
    for phrase, items in zip(phrases.phrases, phrases.items, strict=True):
        if min(index.counts[list(phrase)]) == 0:
            continue
        starts, exact = index.match(phrase, slack)
        if not len(starts):
            continue
        np.add.at(change, starts[exact], 1)
        np.add.at(change, starts[exact] + len(phrase), -1)
        for by_document, at in ((exact_items, starts[exact]), (near_items, starts[~exact])):
            for document in np.unique(np.searchsorted(index.starts, at + slack, side="right") - 1).tolist():
                by_document.setdefault(document, set()).update(items)
    return np.cumsum(change) > 0, exact_items, near_items


def _add_matches(docs: DataFrame, text: str, phrases: Phrases, slack: int, first: bool,
                 keep: Sequence[str]) -> DataFrame:
    """Search one part of the benchmark; matches of earlier parts are carried over."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases.__dict__)
    longest = max(map(len, phrases.phrases), default=0)

    def start():
        wanted = Phrases([], 0)
        wanted.__dict__.update(shared.value)

        def run(texts: pa.Array, *earlier: pa.Array) -> list:
            index = PositionIndex(texts.to_pylist(), wanted.terms, longest + 2 * slack)
            hit, exact, near = _search(index, wanted, slack)
            spans = enumerate(zip(index.starts.tolist(), index.lengths.tolist(), strict=True))
            found = [[np.flatnonzero(hit[at:at + n]).tolist() if i in exact else [] for i, (at, n) in spans],
                     *([sorted(items.get(i, set()) - {None}) for i in range(len(texts))] for items in (exact, near))]
            merged = [[sorted({*new, *old}) for new, old in zip(a, b.to_pylist(), strict=True)]
                      for a, b in zip(found, earlier, strict=True)] if earlier else found
            return [index.lengths, *merged]

        return run

    return add_columns(docs, [text, *([] if first else MATCHES)],
                       "n_words bigint, hit_words array<int>, items array<bigint>, near_items array<bigint>", start, keep,
                       at_once=10_000)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                        item_text: str = "text", window: int = 10, slack: int = 3, largest_part: int = 32 << 20,
                        keep: Sequence[str] | None = None) -> DataFrame:
    """Append n_words, hit_words, items and near_items to the documents (of which `keep` names the columns to keep).

    `hit_words` are the positions of words inside an exact occurrence of `window`
    consecutive benchmark words (or of a whole shorter item), `items` the items that occur
    so, and `near_items` those of which such a phrase occurs with words moved by up to
    `slack` places. The benchmark is sent to the tasks in parts of about `largest_part`
    characters, each searched in a pass of its own. Null texts have no words; items without
    an id mark words but are not listed; repeated rows give repeated results.
    """
    parts, size = [[]], 0
    for row in benchmark.select(F.col(item).cast("bigint"), item_text).toLocalIterator():
        if size >= largest_part:
            parts.append([])
            size = 0
        parts[-1].append(tuple(row))
        size += len(row[1] or "")
    keep = docs.columns if keep is None else keep
    for number, part in enumerate(parts):
        last = number == len(parts) - 1
        docs = _add_matches(docs, text, Phrases(part, window), slack, number == 0, keep if last else [*{*keep, text}])
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark phrase word for word, with their columns."""
    return find_benchmark_text(docs, benchmark, text).where(F.size("hit_words") == 0).select(docs.columns)
