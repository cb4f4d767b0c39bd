"""Nearest vectors by cosine, as a join of blocks.

Queries and candidates are cut into blocks, and every pair of blocks is one task-sized tile.
Within a tile all cosines are first estimated from vectors rounded to 8-bit integers. The
rounding errors bound how far an estimate can be off, so only candidates that may still be
among a query's nearest are computed again in double precision. Heaps merge the tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop, nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector, width) of the vectors that can be compared, each distinct row once."""
    wide = F.col(vector).cast("array<double>")
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(key).isNotNull() & sound & F.exists(wide, lambda x: x != 0))
            .select(F.col(key).cast("bigint").alias("id"), wide.alias("vector"), F.size(wide).alias("width")).distinct())


def _unit(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("id").to_numpy()
    rows = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    # Scaling by the largest component first keeps squares of extreme values finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return ids, rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def quantise(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers: the integers, their scale, the length of the rounded vector and of its error."""
    scale = np.abs(rows).max(axis=1, keepdims=True) / 127
    whole = np.rint(rows / scale)
    rounded = whole * scale
    return (whole.astype(np.int8), scale[:, 0], np.linalg.norm(rounded, axis=1), np.linalg.norm(rows - rounded, axis=1))


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                    k: int) -> list[tuple[int, int, float]]:
    """(query id, id, cosine) of each query's k nearest among the rows; equal cosines go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    # Copies of a vector have one cosine; of n copies only the first k + 1 ids can be needed.
    _, first, copy_of = np.unique(rows, axis=0, return_index=True, return_inverse=True)
    copies = np.split(ids[np.argsort(copy_of.ravel(), kind="stable")], np.cumsum(np.bincount(copy_of.ravel()))[:-1])
    rows = rows[first]
    a, scale_a, long_a, error_a = quantise(queries)
    b, scale_b, _, error_b = quantise(rows)
    # Products of 8-bit integers summed in single precision are exact up to 1,000 components.
    estimate = (a.astype(np.float32) @ b.astype(np.float32).T) * np.outer(scale_a, scale_b)
    off = error_a[:, None] + long_a[:, None] * error_b + 1e-6 * (1 + queries.shape[1] / 1000)
    # One of the best k + 1 may be the query itself.
    place = max(0, len(rows) - k - 1)
    certain = np.partition(estimate - off, place, axis=1)[:, place]
    query, row = np.nonzero(estimate + off >= certain[:, None])
    found = []
    for begin in range(0, len(query), 1 << 16):
        q, r = query[begin:begin + (1 << 16)], row[begin:begin + (1 << 16)]
        found.append((queries[q] * rows[r]).sum(axis=1))
    cosine = np.concatenate(found)
    borders = np.searchsorted(query, np.arange(len(queries) + 1)).tolist()
    best = []
    for q, own in enumerate(query_ids.tolist()):
        near = ((score, -other) for score, r in zip(cosine[borders[q]:borders[q + 1]].tolist(),
                                                   row[borders[q]:borders[q + 1]].tolist(), strict=True)
                for other in copies[r][:k + 1].tolist() if other != own)
        best += [(own, -other, score) for score, other in nlargest(k, near)]
    return best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            block: int = 4096) -> DataFrame:
    """The k nearest rows of `vectors` to every row of `queries`: query_id, rank (from 1), vec_id, score.

    The score is the cosine in double precision; equal scores are ranked by the smaller id.
    A row is never its own neighbour. Vectors that are null, empty, all zero or hold a null or
    non-finite component take no part, and vectors of different lengths are not compared.
    Repeated rows count once. Blocks hold about `block` rows whatever the size of the tables.
    """
    candidates, wanted = usable(vectors, key, vector), usable(queries, key, vector)
    across, down = (max(1, -(-frame.count() // block)) for frame in (vectors, queries))

    def blocks(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Give each row its own block, and a copy for each block of the other side."""
        return (frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = nearest_in_tile(*_unit(left), *_unit(right), k) if left.num_rows and right.num_rows else []
        return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(
            [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list] = {}
        for batch in batches:
            for query, other, score in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                heap = heaps.setdefault(query, [])
                (heappush if len(heap) < k else heappushpop)(heap, (score, -other))
        rows = [(query, rank, -other, score) for query, heap in heaps.items()
                for rank, (score, other) in enumerate(sorted(heap, reverse=True), 1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], kind) for i, kind in enumerate([pa.int64(), pa.int32(), pa.int64(), pa.float64()])],
            names=["query_id", "rank", "vec_id", "score"])

    on = ["width", "row_block", "column_block"]
    tiles = (blocks(wanted, "row_block", down, "column_block", across).groupBy(on)
             .cogroup(blocks(candidates, "column_block", across, "row_block", down).groupBy(on))
             .applyInArrow(tile, "query_id bigint, vec_id bigint, score double"))
    return tiles.repartition("query_id").mapInArrow(merge, "query_id bigint, rank int, vec_id bigint, score double")
