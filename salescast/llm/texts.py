"""Vectorised helpers over Arrow text columns.

Texts stay one byte buffer with row offsets, so statistics over millions of
words are a few NumPy passes instead of Python loops. Work is cut into blocks
of a few megabytes, which bounds memory whatever the batch holds; only a single
text longer than a block makes a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20

_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_SHIFT = np.uint64(33)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, end row, bytes, offsets)`` blocks.

    ``offsets`` has one more entry than the block has rows. NULL reads as an
    empty text.
    """
    rows = len(column)
    if not rows:
        return
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    bounds = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + rows + 1].astype(np.int64)
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        end = min(max(end, first + 1), rows)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and per-row counts of the words of a block.

    A word is a maximal run of bytes other than space and ``\\t`` to ``\\r``
    inside one row.
    """
    rows = len(offsets) - 1
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(rows, np.int64)
    inside = (data != 32) & ((data < 9) | (data > 13))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < len(data)]
    opens[first] = inside[first]
    last = offsets[1:][offsets[1:] > 0] - 1
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Finalised 64-bit hashes: every input bit reaches every output bit."""
    values = (values ^ (values >> _SHIFT)) * _MIX[0]
    values = (values ^ (values >> _SHIFT)) * _MIX[1]
    return values ^ (values >> _SHIFT)


class WordHasher:
    """64-bit hashes of byte ranges, equal for equal bytes anywhere.

    A running polynomial over the block gives each range's value from two
    lookups; multiplying by the inverse power of its start makes it
    independent of the place.
    """

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        with np.errstate(over="ignore"):
            self._powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, _BASE)]))
            self._inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, inverse)]))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self._powers) <= len(data):
            self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[: len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self._inverses[starts])


def shingle_sets(column: pa.Array, words: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are compared with A-Z in lower case. A text with fewer words than a
    shingle has its whole word sequence as one; without words the set is empty.
    """
    factors = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, _, data, offsets in text_blocks(column):
        data = lower_ascii(data)
        starts, ends, counts = word_bounds(data, offsets)
        keys = hasher(data, starts, ends)
        sums = np.zeros(len(keys), np.uint64)
        for place in range(words):
            sums[: max(len(keys) - place, 0)] += keys[place:] * factors[place]
        sums = mixed(sums)
        begin = 0
        for count in counts.tolist():
            if count >= words:
                yield np.unique(sums[begin : begin + count - words + 1])
            elif count:
                part = keys[begin : begin + count] * factors[:count]
                yield mixed(np.array([part.sum(dtype=np.uint64) + np.uint64(count)]))
            else:
                yield sums[:0]
            begin += count


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block's characters as numbers, and the offsets counted in characters."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    if len(points) == len(data):
        return points, offsets
    begun = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=begun[1:])
    return points, begun[offsets]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each row's slice of ``values`` (rows by ``offsets``); 0 for empty rows."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def map_texts(docs: DataFrame, text: str, keep: dict[str, Column] | None, run: Callable, added: str) -> DataFrame:
    """Run an Arrow function over a text column and the columns to keep.

    ``run`` gets batches with the text first and returns the other columns and
    those of the schema text ``added``. ``keep`` names expressions to carry over; by
    default every other column of ``docs`` that ``added`` doesn't replace. Names of
    kept columns can't clash with those used inside.
    """
    names = [field.split()[0] for field in added.split(", ")]
    keep = keep or {c: F.col(f"`{c}`") for c in docs.columns if c != text and c not in names}
    rows = docs.select(F.col(f"`{text}`").alias("text_body"), *(c.alias(f"kept_{i}") for i, c in enumerate(keep.values())))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]
    found = rows.mapInArrow(run, ", ".join([*fields, added]))
    return found.select(*(F.col(f"kept_{i}").alias(name) for i, name in enumerate(keep)), *names)
