"""Helpers for Python tasks fed with Arrow batches: texts in bounded slices, whole keys in sorted runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 8 << 20
CACHED_WORDS = 200_000


def slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``most`` bytes, one row at least."""
    rows = max(1, int(batch.num_rows * most / max(most, batch.nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def with_text_columns(
    df: DataFrame, text: str, fields: str, worker: Callable[[], Callable[[list[str | None]], list[list]]]
) -> DataFrame:
    """``df`` with columns computed from the column ``text``, without a shuffle.

    ``fields`` declares the new columns (``"n_tokens long, ..."``); they replace columns
    of the same name, in any case. ``worker`` is called once in each task and returns the
    function that turns a list of texts into one list of values per new column.
    """
    added = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in taken]
    clash = text if text not in kept else None
    source = df.select(*[df[c] for c in kept], *([df[text].alias("__text")] if clash else []))
    schema = T.StructType([*(df.schema[c] for c in kept), *added])
    arrow_types = _arrow_types(added)
    column = "__text" if clash else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = worker()
        for batch in batches:
            for piece in slices(batch):
                values = compute(piece.column(column).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(c) for c in kept), *(pa.array(v, t) for v, t in zip(values, arrow_types, strict=True))],
                    names=[*kept, *added.names],
                )

    return source.mapInArrow(run, schema)


def _arrow_types(schema: T.StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in schema]


def whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by the integer column ``key``, cut anew so that no key is split over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


class WordCache(dict):
    """Values of words, each computed when first met; starts again from ``known`` when full."""

    def __init__(self, compute: Callable[[str], object], known: dict | None = None, most: int = CACHED_WORDS):
        super().__init__(known or {})
        self.compute, self.known, self.most = compute, known or {}, most + len(known or {})

    def __missing__(self, word: str):
        value = self.compute(word)
        if len(self) >= self.most:
            self.clear()
            self.update(self.known)
        self[word] = value
        return value
