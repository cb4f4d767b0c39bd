"""Language identification with error-correcting output codes.

Every language has a codeword of several bits. For each bit a binary classifier on byte
n-grams predicts which half of the languages a text belongs to. The language is the one
whose codeword has the smallest loss, with bits weighted by how well their classifier
separates the training texts; a near tie between two codewords flags the text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.batches import add_columns

UNKNOWN = "und"
FEATURES = 1 << 13
_LETTER = regex.compile(r"\p{L}")


def features(text: str) -> np.ndarray:
    """Square roots of the counts of hashed byte trigrams, scaled to length one."""
    data = np.frombuffer(b" " + text.encode().lower() + b" ", np.uint8).astype(np.uint32)
    grams = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) >> np.uint32(19)
    counts = np.sqrt(np.bincount(grams, minlength=FEATURES)).astype(np.float32)
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


def codewords(languages: int, most_bits: int = 512) -> np.ndarray:
    """One row of +1 and -1 per language; any two rows differ in about half of the bits.

    Beyond `most_bits` bits, a fixed random choice of them keeps the rows about as far apart.
    """
    size = 1 << max(3, languages.bit_length())
    bits = np.sort(np.random.default_rng(0).permutation(size)[:most_bits])
    both = np.arange(1, languages + 1)[:, None] & bits
    code = 1 - 2 * (np.bitwise_count(both).astype(int) & 1)
    return code[:, np.abs(code.sum(axis=0)) < languages] if languages > 1 else code[:, :1]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # features x bits
    trust: np.ndarray  # weight of each bit's loss

    def decode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The index of the best language, its share of the belief, and whether the runner-up is close."""
        margins = np.clip(rows @ self.weights, -1.5, 1.5)
        # The weighted sum of exp(-margin * bit) over the bits, which are +1 or -1.
        loss = (np.cosh(margins) @ self.trust)[:, None] - (np.sinh(margins) * self.trust) @ self.code.T
        belief = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        belief /= belief.sum(axis=1, keepdims=True)
        top = np.sort(belief, axis=1)
        second = top[:, -2] if belief.shape[1] > 1 else np.zeros(len(top))
        return belief.argmax(axis=1), top[:, -1], top[:, -1] - second < 0.1 * (top[:, -1] + second)


def fair_share(counts: list[int], most_each: int, total: int) -> int:
    """How many texts of each language to learn from so that all together are at most `total`.

    What small languages leave goes to the others. Every language has at least one text.
    """
    return next((n for n in range(most_each, 1, -1) if sum(min(n, count) for count in counts) <= total), 1)


def fit(rows: list[tuple[bytes, bytes]], target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Regularised least squares for every bit: its weights, and how often they tell its side.

    A row is the places (16-bit integers) and values (32-bit floats) of its features. The equations
    are solved in the space of the rows or of the features, whichever is smaller.
    """
    def dense(begin: int, end: int) -> np.ndarray:
        x = np.zeros((min(end, len(rows)) - begin, FEATURES), np.float32)
        for i, (at, value) in enumerate(rows[begin:end]):
            x[i, np.frombuffer(at, np.int16)] = np.frombuffer(value, np.float32)
        return x

    blocks = [(begin, begin + 1000) for begin in range(0, len(rows), 1000)]
    few = len(rows) <= FEATURES
    if few:
        x = dense(0, len(rows))
        products, wanted = x @ x.T, target
    else:
        products, wanted = np.zeros((FEATURES, FEATURES), np.float32), np.zeros((FEATURES, target.shape[1]), np.float32)
        for begin, end in blocks:
            x = dense(begin, end)
            products += x.T @ x
            wanted += x.T @ target[begin:end]
    products[np.diag_indices(len(products))] += 0.02
    weights = np.linalg.solve(products, wanted)
    weights = x.T @ weights if few else weights
    right = sum((np.sign(dense(begin, end) @ weights) == target[begin:end]).sum(axis=0) for begin, end in blocks)
    return weights, right / len(rows)


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          per_language: int = 250, most_texts: int = 15_000) -> LanguageModel | None:
    """Fit the bit classifiers on at most `per_language` texts of each language.

    Every language with a usable row is learned. With many languages each has fewer texts, so
    that all have at most `most_texts` together, but never less than one. The sample is the
    rows with the smallest key hashes, so it does not depend on the partitioning. Rows with a
    null text or language are left out. Without any usable row there is no model.
    """
    place = F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key))
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), place.alias("place"), F.col(key).alias("key"), F.col(text).alias("text"))
    known = dict(sorted(tuple(row) for row in usable.groupBy("lang").count().collect()))
    if not known:
        return None
    share = fair_share(list(known.values()), per_language, most_texts)

    def first(rows: DataFrame, *order: str) -> DataFrame:
        return rows.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("n") <= share)

    # At most most_texts places, or one for each language.
    chosen = first(usable.select("lang", "place", "key"), "place", "key").select("lang", "place").distinct()
    sample = usable.join(F.broadcast(chosen), ["lang", "place"])

    def start():
        def run(texts: pa.Array) -> list:
            rows = [features(value) for value in texts.to_pylist()]
            return [[np.flatnonzero(row).astype(np.int16).tobytes() for row in rows], [row[row > 0].tobytes() for row in rows]]

        return run

    found = add_columns(sample, ["text"], "at binary, value binary", start, keep=["lang", "place", "key"])
    # Rows that share a key were all found by it.
    rows = sorted(first(found, "place", "key", "at", "value").collect(), key=lambda row: (row["lang"], row["n"]))
    code = codewords(len(known)).astype(np.float32)
    number = {language: i for i, language in enumerate(known)}
    weights, right = fit([(row["at"], row["value"]) for row in rows], code[[number[row["lang"]] for row in rows]])
    trust = np.clip(right - 0.5, 0.01, None)
    return LanguageModel(list(known), code, weights.astype(np.float32), trust / trust.sum())


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """Append lang_pred, score (0 to 1) and ambiguous to the rows.

    A null text, one without any letter, and every text when there is no model get `und`
    with score 0. The whole text counts, whatever its length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model and vars(model))

    def start():
        known = LanguageModel(**shared.value) if shared.value else None

        def run(texts: pa.Array) -> list:
            names, scores, unsure = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
            for begin in range(0, len(texts), 256):
                values = texts[begin:begin + 256].to_pylist()
                at = [i for i, value in enumerate(values) if known and value and _LETTER.search(value)]
                if not at:
                    continue
                best, belief, close = known.decode(np.stack([features(values[i]) for i in at]))
                for i, language in zip(at, best.tolist(), strict=True):
                    names[begin + i] = known.languages[language]
                scores[[begin + i for i in at]], unsure[[begin + i for i in at]] = belief, close
            return [names, scores, unsure]

        return run

    return add_columns(docs, [text], "lang_pred string, score double, ambiguous boolean", start, keep)
