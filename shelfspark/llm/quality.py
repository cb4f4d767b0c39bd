"""Document quality from a small convolutional network on bytes, trained and run in numpy.

Learned filters of four bytes slide over the whole text. Their responses are averaged
within overlapping chunks, the strongest chunk counts for each filter (max-pooling), and a
logistic unit combines the filters into one probability. One more filter per distance
responds where a byte equals the byte that far before it: it sees words said over and over,
which filters for particular bytes cannot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import add_columns

TAPS = 4
BLOCK = 256  # a chunk is two neighbouring blocks, so chunks overlap by half
DISTANCES = range(2, 34)
SLICE = 1024 * BLOCK  # bytes handled at once, whatever the length of a text


class Texts:
    """Texts laid end to end as bytes, each padded to two or more whole blocks."""

    def __init__(self, texts: list[str | None]):
        raw = [(text or "").encode() for text in texts]
        lengths = np.array([len(r) for r in raw])
        blocks = np.maximum(2, -(-lengths // BLOCK))
        self.data = np.frombuffer(b"".join([r.ljust(n * BLOCK, b"\0") for r, n in zip(raw, blocks.tolist(), strict=True)]),
                                  np.uint8)
        ends = np.cumsum(blocks)
        # Every block but a text's last starts a chunk; `first` is where each text's chunks start.
        self.chunks = np.delete(np.arange(len(self.data) // BLOCK), ends - 1)
        self.first = ends - blocks - np.arange(len(raw))
        self.counts = blocks - 1
        begin = (self.chunks - np.repeat(ends - blocks, self.counts)) * BLOCK
        self.sizes = np.clip(np.repeat(lengths, self.counts) - begin, 16, 2 * BLOCK).astype(np.float32)
        self.real = self.data != 0

    def average(self, block_sums: np.ndarray) -> np.ndarray:
        """Averages over chunks from sums over blocks."""
        return ((block_sums[self.chunks] + block_sums[self.chunks + 1]).T / self.sizes).T


@dataclass
class ByteNetwork:
    taps: np.ndarray  # TAPS x 256 x filters: what each byte adds to each filter
    bias: np.ndarray  # filters
    mix: np.ndarray  # filters, and last the repetition filter
    shift: np.ndarray  # one number

    def chunk_averages(self, texts: Texts) -> np.ndarray:
        """The average response of every learned filter in every chunk."""
        sums = []
        for begin in range(0, len(texts.data), SLICE):
            data = texts.data[begin:begin + SLICE + TAPS - 1]
            total = np.take(self.taps[0], data, axis=0)
            for k in range(1, TAPS):
                total[:-k] += np.take(self.taps[k], data[k:], axis=0)
            total = np.maximum(total[:SLICE] + self.bias, 0) * texts.real[begin:begin + SLICE, None]
            sums.append(total.reshape(-1, BLOCK, self.bias.size).sum(axis=1))
        return texts.average(np.concatenate(sums))

    def score(self, texts: Texts) -> np.ndarray:
        pooled = np.maximum.reduceat(self.chunk_averages(texts), texts.first, axis=0)
        return _logistic(np.column_stack([pooled, repetition(texts)]) @ self.mix + self.shift)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def repetition(texts: Texts) -> np.ndarray:
    """Per text, for its most repetitive chunk: tenths of its bytes that equal the byte some distance before.

    The distance may change every 64 bytes, since different words repeat one after another.
    """
    best = np.zeros(len(texts.data) // 64, np.uint8)
    same = np.zeros(len(texts.data), bool)
    for distance in DISTANCES:
        np.equal(texts.data[distance:], texts.data[:-distance], out=same[distance:])
        same &= texts.real
        np.maximum(best, np.bitwise_count(np.packbits(same).view(np.uint64)), out=best)
    per_block = 10 * best.reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.float32)
    return np.maximum.reduceat(texts.average(per_block), texts.first)


def fit(texts: list[str], good: np.ndarray, filters: int = 8, steps: int = 80, seed: int = 7) -> ByteNetwork:
    """Gradient descent (Adam) on the logistic loss, with both classes weighing the same."""
    rng = np.random.default_rng(seed)
    sign = np.where(np.arange(filters + 1) % 2, 1, -1)
    net = ByteNetwork(rng.normal(0, 0.3, (TAPS, 256, filters)).astype(np.float32), np.zeros(filters, np.float32),
                      sign.astype(np.float32), np.zeros(1, np.float32))
    batch = Texts(texts)
    repeated = repetition(batch)
    weight = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))
    moments = {name: (np.zeros_like(p), np.zeros_like(p)) for name, p in vars(net).items()}
    for step in range(1, steps + 1):
        averages = net.chunk_averages(batch)
        pooled = np.maximum.reduceat(averages, batch.first, axis=0)
        inputs = np.column_stack([pooled, repeated])
        error = (weight * (_logistic(inputs @ net.mix + net.shift) - good)).astype(np.float32)
        slopes = {"mix": inputs.T @ error, "shift": error.sum(keepdims=True),
                  "taps": np.zeros_like(net.taps), "bias": np.zeros_like(net.bias)}
        # Only the strongest chunk of a text passes its error on to a filter.
        strongest = averages == np.repeat(pooled, batch.counts, axis=0)
        for f in range(filters):
            chunk = np.flatnonzero(strongest[:, f])
            push = error[np.searchsorted(batch.first, chunk, side="right") - 1] * net.mix[f] / batch.sizes[chunk]
            at = batch.chunks[chunk, None] * BLOCK + np.arange(2 * BLOCK)
            windows = [np.take(batch.data, at + k, mode="clip") for k in range(TAPS)]
            response = net.bias[f] + sum(net.taps[k, windows[k], f] for k in range(TAPS))
            flow = (push[:, None] * batch.real[at] * (response > 0)).ravel()
            slopes["bias"][f] = flow.sum()
            for k in range(TAPS):
                slopes["taps"][k, :, f] = np.bincount(windows[k].ravel(), flow, 256)
        for name, (mean, square) in moments.items():
            slope = slopes[name] + 1e-5 * getattr(net, name)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            move = mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            setattr(net, name, (getattr(net, name) - 0.07 * move).astype(np.float32))
    return net


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          per_class: int = 250, longest: int = 50_000) -> ByteNetwork | None:
    """Fit the network on at most `per_class` good (label 1) and bad (label 0) texts.

    The sample is the labelled rows with the smallest key hashes, so it does not depend on
    the partitioning; texts of more than `longest` characters are not learned from. Rows with
    a null key, label or text are left out. Without texts of both classes there is no model.
    """
    usable = docs.where(F.length(text) <= longest).select(F.col(key).alias("id"), F.col(text).alias("text"))
    # Labels may cover far more ids than there are texts, so only those with a text are chosen from.
    labelled = (labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), (F.col(label) == 1).alias("good"))
                .join(usable.select("id"), "id", "left_semi"))
    classes = [labelled.where(F.col("good") == good).orderBy(F.xxhash64("id"), "id").limit(per_class) for good in (True, False)]
    rows = (usable.join(F.broadcast(classes[0].union(classes[1])), "id").orderBy(F.xxhash64("id"), "id", "text")
            .limit(4 * per_class).collect())
    sample = [row for good in (True, False) for row in [r for r in rows if r["good"] == good][:per_class]]
    good = np.array([row["good"] for row in sample], bool)
    return fit([row["text"] for row in sample], good) if good.any() and not good.all() else None


def score(docs: DataFrame, model: ByteNetwork | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append `score`, the probability from 0 to 1 that the whole text is of good quality.

    Null counts as an empty text. Without a model every text scores 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model and vars(model))

    def start():
        network = ByteNetwork(**shared.value) if shared.value else None

        def run(texts: pa.Array) -> list:
            if network is None:
                return [np.full(len(texts), 0.5)]
            parts = [network.score(Texts(texts[i:i + 128].to_pylist())) for i in range(0, len(texts), 128)]
            return [np.concatenate([*parts, np.zeros(0)]).astype(np.float64)]

        return run

    return add_columns(docs, [text], "score double", start, keep)
