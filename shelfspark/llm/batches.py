"""Run a function over the Arrow batches of a DataFrame and append its results as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def unused(name: str, columns: Sequence[str]) -> str:
    """A column name starting like `name` that none of the columns has."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def by_size(batches: Iterator[pa.RecordBatch], column: int, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about `most` bytes of text or binary data in one column, a row at least."""
    for batch in batches:
        slice_of = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)) // most
        cuts = np.flatnonzero(np.diff(slice_of)) + 1
        yield from (batch.slice(a, b - a) for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]))
        pa.default_memory_pool().release_unused()


def add_columns(df: DataFrame, inputs: Sequence[str], fields: str, start: Callable[[], Callable],
                keep: Sequence[str] | None = None, at_once: int = 2000) -> DataFrame:
    """Append the columns `fields` (a DDL string), computed batch by batch from the columns `inputs`.

    `start()` runs once per task and returns a function that takes one Arrow array per
    input and returns one sequence or Arrow array per new column. `keep` names the input columns to
    carry along (default: all). Carried columns that share a name with a new
    one are replaced, so extra columns of the input can never collide with the results. The function gets at
    most `at_once` rows, which bounds the memory of a Python worker.
    """
    added = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in added.fields}
    carried = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    others = [c for c in inputs if c not in carried]
    source = df.select(*[df[c] for c in carried], *[df[c].alias(unused(f"_{c}", df.columns)) for c in others])
    places = [carried.index(c) if c in carried else len(carried) + others.index(c) for c in inputs]
    schema = StructType([*source.select(*carried).schema.fields, *added.fields])
    width, names = len(carried), [*carried, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added.fields]
        compute = start()
        for batch in (whole.slice(i, at_once) for whole in batches for i in range(0, whole.num_rows, at_once)):
            made = compute(*[batch.column(i) for i in places])
            made = [m if isinstance(m, pa.Array) else pa.array(m, t) for m, t in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *made], names=names)

    return source.mapInArrow(run, schema)
