"""Byte-level BPE as a streaming transducer, and its incremental decoder.

Merges near the end of a buffer can still change when more bytes arrive, but
only so far back: a change moves left one token at a time, and each step needs
a merge of lower priority whose right part starts with the token before. The
longest such chain in the merge list is its *sufficient lookahead*. The encoder
therefore reads a piece through a window, emits every token that ends at least
that far before the window's end, and goes on from there. Memory stays constant
however long a piece is. The decoder turns ids into bytes and feeds them to a
UTF-8 state machine that keeps at most three pending bytes.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.texts import map_texts

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WINDOW = 1024
KEPT_PIECES = 700_000
NO_MERGE = 1 << 62


@dataclass
class Vocabulary:
    """Merge list and byte values of a byte-level BPE tokenizer file.

    ``merges`` maps ``left << 20 | right`` to ``priority << 20 | merged``.
    ``singles`` has the id of each byte.
    """

    singles: list[int]
    merges: dict[int, int]
    values: list[bytes]
    special: dict[str, int]
    lookahead: int


def byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in vocabulary files: itself where it
    is visible, else the next free character from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, free = {}, 256
    for byte in range(256):
        if byte in visible:
            letters[chr(byte)] = byte
        else:
            letters[chr(free)] = byte
            free += 1
    return letters


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Bytes after which a token can no longer change.

    ``reach[left]`` is the farthest that a change can have moved by merges of
    higher priority whose last step had ``left`` as its left part.
    """
    reach: dict[bytes, int] = {}
    most = 0
    for left, right in merges:
        before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), before + len(left))
        most = max(most, reach[left])
    return most


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file with a byte-level BPE model."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    letters, ids = byte_letters(), held["model"]["vocab"]
    special = {x["content"]: x["id"] for x in held["added_tokens"]}
    values = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, place in ids.items():
        values[place] = bytes(letters[c] for c in token)
    for token, place in special.items():
        values[place] = token.encode()
    pairs = [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in held["model"]["merges"]]
    merges = {ids[a] << 20 | ids[b]: rank << 20 | ids[a + b] for rank, (a, b) in enumerate(pairs)}
    singles = [0] * 256
    for letter, byte in letters.items():
        singles[byte] = ids[letter]
    return Vocabulary(singles, merges, values, special, sufficient_lookahead((values[ids[a]], values[ids[b]]) for a, b in pairs))


def merge(ids: list[int], merges: dict[int, int]) -> list[int]:
    """Apply merges in order of priority, keeping the merge of each neighbouring pair."""
    find = merges.get
    ready = [find(a << 20 | b, NO_MERGE) for a, b in zip(ids, ids[1:])]
    while ready:
        best = min(ready)
        if best == NO_MERGE:
            break
        at = ready.index(best)
        one = ids[at] = best & 0xFFFFF
        del ids[at + 1], ready[at]
        if at:
            ready[at - 1] = find(ids[at - 1] << 20 | one, NO_MERGE)
        if at < len(ready):
            ready[at] = find(one << 20 | ids[at + 1], NO_MERGE)
    return ids


def _merge_long(ids: list[int], merges: dict[int, int]) -> list[int]:
    """The same result for long inputs, with candidate pairs in a heap."""
    size = len(ids)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(place: int) -> None:
        nxt = after[place]
        if nxt < size and (found := merges.get(pair := ids[place] << 20 | ids[nxt])) is not None:
            heapq.heappush(heap, (found, place, pair))

    for place in range(size - 1):
        offer(place)
    while heap:
        merged, place, pair = heapq.heappop(heap)
        nxt = after[place]
        if nxt >= size or ids[place] << 20 | ids[nxt] != pair:
            continue
        ids[place], ids[nxt] = merged & 0xFFFFF, -1
        after[place] = after[nxt]
        if after[nxt] < size:
            before[after[nxt]] = place
        if before[place] >= 0:
            offer(before[place])
        offer(place)
    return [x for x in ids if x >= 0]


class Encoder(dict):
    """Encodes texts; as a dictionary it keeps the ids of pieces seen lately.

    Keys are stretches of text between safe cuts (before a blank that follows
    or precedes a visible character), values their ids as little-endian bytes.
    """

    def __init__(self, vocabulary: Vocabulary, window: int = WINDOW) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.window = max(window, 4 * vocabulary.lookahead)
        self.pieces: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT)
        self.unsafe = regex.compile(r"\s (?:\s|\Z)")
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special))) + ")") if vocabulary.special else None

    def stream(self, piece: bytes) -> Iterable[int]:
        """Ids of one piece; those of a long one come as soon as they are stable."""
        singles, merges = self.vocabulary.singles, self.vocabulary.merges
        if len(piece) <= 24:
            return merge([singles[b] for b in piece], merges)
        return self._windows(piece)

    def _windows(self, piece: bytes) -> Iterator[int]:
        singles, merges, values = self.vocabulary.singles, self.vocabulary.merges, self.vocabulary.values
        at = 0
        while at < len(piece):
            part = piece[at : at + self.window]
            ids = _merge_long([singles[b] for b in part], merges)
            if at + len(part) == len(piece):
                yield from ids
                return
            stable = len(part) - self.vocabulary.lookahead
            done = 0
            for one in ids:
                if done + len(values[one]) > stable:
                    break
                done += len(values[one])
                yield one
            at += done

    def __missing__(self, stretch: str) -> bytes:
        out = []
        for piece in self.split.findall(stretch):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = array("I", self.stream(piece.encode())).tobytes()
                if len(piece) <= 64:
                    if len(self.pieces) >= KEPT_PIECES:
                        self.pieces.clear()
                    self.pieces[piece] = ids
            out.append(ids)
        ids = b"".join(out)
        if len(stretch) <= 64:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[stretch] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        if self.unsafe.search(text):
            return b"".join(map(self.__getitem__, regex.split(r"(?<=\S)(?= )", text)))
        first, *rest = text.split(" ")
        head = self[first] if first else b""
        return head + b"".join([self[" " + x] for x in rest])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.marks is None or not any(mark in text for mark in self.vocabulary.special):
            return self._plain(text)
        special = self.vocabulary.special
        return b"".join(special[x].to_bytes(4, "little") if x in special else self._plain(x) for x in self.marks.split(text))


def decode(blocks: Iterable[Iterable[int]], values: list[bytes]) -> Iterator[str]:
    """Text of a stream of id blocks; incomplete or invalid bytes give U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for block in blocks:
        yield machine.decode(b"".join([values[i] for i in block]))
    yield machine.decode(b"", True)


def round_trip(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """Encode and decode every text: ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    NULL counts as an empty text, with no tokens and the digests of no bytes.
    """
    # A Python worker keeps a broadcast value between tasks, and with it the encoder's pieces.
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vars(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(Vocabulary(**shared.value["vocabulary"]))
        encoder, values = shared.value["encoder"], shared.value["vocabulary"]["values"]
        for batch in batches:
            counts, sums, backs = [], [], []
            for one in batch.column(0):
                ids = encoder.encode(one.as_py() or "")
                back = hashlib.sha256()
                numbers = memoryview(ids).cast("I")
                for part in decode((numbers[i : i + 65536] for i in range(0, len(numbers), 65536)), values):
                    back.update(part.encode())
                counts.append(len(numbers))
                sums.append(hashlib.sha256(ids).hexdigest())
                backs.append(back.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(counts, pa.int64()), pa.array(sums, pa.string()), pa.array(backs, pa.string())],
                names=[*batch.schema.names[1:], "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return map_texts(docs, text, keep, run, "n_tokens long, ids_sha256 string, decoded_sha256 string")
