"""Best-fit packing of tokenized documents into fixed-length sequences.

Lengths are whole numbers up to the capacity, so a histogram of lengths, of a
size that doesn't depend on the corpus, is all that planning needs:

* Large pieces, above a third of the capacity, go at most two to a sequence. A
  greedy matching pairs the longest with the longest that still fits.
* Small pieces then go, longest first, into the tightest gap that holds them;
  new sequences open only when no gap does.

The plan handles equal pieces together and says where the n-th piece of each
length goes. Spark numbers the pieces of each length in salted groups, so a very
common length is numbered by many tasks, and looks their places up.
"""

from __future__ import annotations

import bisect
import re
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescast.llm.bpe import KEPT_PIECES, byte_letters
from salescast.llm.texts import map_texts

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
ASCII_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+"
GROUP_ROWS = 20_000


class WordEncoder(dict):
    """Ids of texts under a lower-casing BPE tokenizer with word ends.

    ``source`` is the text of a ``tokenizers`` file. As a dictionary it keeps the ids of stretches between blanks. Stretches of
    Latin text are split here and their words looked up or merged by the
    ``tokenizers`` library, which encodes every other stretch as a whole.
    """

    def __init__(self, source: str) -> None:
        super().__init__()
        self.library = Tokenizer.from_str(source)
        self.merge = self.library.model.tokenize
        self.words = regex.compile(WORDS)
        self.ascii_words = re.compile(ASCII_WORDS)
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.pieces: dict[str, bytes] = {}

    def _whole(self, stretch: str) -> bytes:
        return array("I", self.library.encode(stretch, add_special_tokens=False).ids).tobytes()

    def __missing__(self, stretch: str) -> bytes:
        if not stretch:
            return b""
        if len(stretch) > 64:
            return self._whole(stretch)
        if "<|" in stretch or not stretch.isascii() and max(stretch) >= "\u0250":
            ids = self._whole(stretch)
        else:
            plain = stretch.isascii()
            words = self.ascii_words.findall(stretch.lower()) if plain else self.words.findall(normalize("NFC", stretch).lower())
            parts = []
            for word in words:
                found = self.pieces.get(word)
                if found is None:
                    if len(self.pieces) >= KEPT_PIECES:
                        self.pieces.clear()
                    letters = word if plain and word.isalnum() else word.encode().decode("latin-1").translate(self.letters)
                    found = self.pieces[word] = array("I", [x.id for x in self.merge(letters)]).tobytes()
                parts.append(found)
            ids = b"".join(parts)
        if len(self) >= KEPT_PIECES:
            self.clear()
        self[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, text: str = "text", keep: dict[str, Column] | None = None
) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and cut only what is longer than ``capacity``.

    Returns ``keep`` columns, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids_crc32``. NULL counts as an empty text, whose
    one id is ``end_id``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"source": file.read()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps a broadcast value between tasks, and with it the encoder's words.
        if "encoder" not in shared.value:
            shared.value["encoder"] = WordEncoder(shared.value["source"])
        encoder, last, width = shared.value["encoder"], end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows, starts, sizes, sums = array("q"), array("q"), array("q"), array("q")
            for row, one in enumerate(batch.column(0)):
                ids = encoder.encode(one.as_py() or "") + last
                for at in range(0, len(ids), width):
                    part = ids[at : at + width]
                    rows.append(row)
                    starts.append(at // 4)
                    sizes.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            start = np.array(starts, np.int64)
            kept = batch.select(range(1, batch.num_columns)).take(pa.array(np.array(rows, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array((start // capacity).astype(np.int32)), pa.array(start), pa.array(np.array(sizes, np.int64)), pa.array(np.array(sums, np.int64))],
                names=[*kept.schema.names, "piece", "start", "length", "ids_crc32"],
            )

    return map_texts(docs, text, keep, cut, "piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the n-th piece of each length goes.

    Each row ``(length, first, sequence, each, offset)`` places the pieces of that
    length from number ``first`` on: ``each`` of them side by side from ``offset``
    in every sequence from ``sequence`` on.
    """
    left = dict(counts)
    placed = dict.fromkeys(counts, 0)
    rows: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps: list[int] = []
    opened = 0

    def put(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        rows.append((length, placed[length], sequence, each, offset))
        placed[length] += count
        left[length] -= count

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(open_gaps, gap)
            gaps[gap].append((sequence, count))

    large = sorted(x for x in counts if 3 * x > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect.bisect_right(large, min(length, capacity - length)) - 1
            while at >= 0 and not left[large[at]]:
                at -= 1
            mate = large[at] if at >= 0 else 0
            if mate == length and left[length] > 1:
                count = left[length] // 2
                put(length, 2 * count, opened, 2, 0)
                leave(capacity - 2 * length, opened, count)
            else:
                if mate == length:
                    at -= 1
                    while at >= 0 and not left[large[at]]:
                        at -= 1
                    mate = large[at] if at >= 0 else 0
                count = min(left[length], left[mate]) if mate else left[length]
                put(length, count, opened, 1, 0)
                if mate:
                    put(mate, count, opened, 1, length)
                leave(capacity - length - mate, opened, count)
            opened += count

    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(open_gaps, length)
            if at < len(open_gaps):
                gap = open_gaps[at]
                sequence, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], open_gaps[at]
            else:
                gap, sequence, count = capacity, opened, -(-left[length] // (capacity // length))
                opened += count
            each = min(gap // length, left[length])
            used = min(count, left[length] // each)
            put(length, used * each, sequence, each, capacity - gap)
            leave(gap - each * length, sequence, used)
            leave(gap, sequence + used, count - used)
    return np.array(rows, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``order`` names columns that tell pieces apart; rows equal in them are
    interchangeable. ``pieces`` is read twice, so it should be a written table.
    """
    total = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(total, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(plan)
    groups = max(1, sum(total.values()) // GROUP_ROWS)
    salted = pieces.withColumn("packing_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = salted.groupBy("length", "packing_group").agg(F.count("*").alias("packing_size"))
    before = Window.partitionBy("length").orderBy("packing_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "packing_group", F.coalesce(F.sum("packing_size").over(before), F.lit(0)).alias("packing_before"))
    numbered = salted.withColumn("packing_place", F.row_number().over(Window.partitionBy("length", "packing_group").orderBy(*order)) - 1)
    numbered = numbered.join(sizes, ["length", "packing_group"])
    fields = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
    rows = numbered.select("length", (F.col("packing_before") + F.col("packing_place")).alias("packing_rank"), *(F.col(f"`{f.name}`").alias(f"kept_{i}") for i, f in enumerate(fields)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        keys = plan[:, 0] << 44 | plan[:, 1]
        for batch in batches:
            length, rank = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            at = np.searchsorted(keys, length << 44 | rank, "right") - 1
            _, first, sequence, each, offset = plan[at].T
            turn, slot = np.divmod(rank - first, each)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(sequence + turn), pa.array(offset + slot * length)], names=[*(f.name for f in fields), "sequence_id", "offset"]
            )

    listed = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields)
    return rows.mapInArrow(place, f"{listed}sequence_id long, offset long")
