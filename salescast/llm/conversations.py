"""Least-cost repair of conversations to ``system? (user assistant)+``.

A repair is a derivation in a weighted hypergraph. An item is ``(turns read, role of
the last turn kept)``; every deduction appends one edit to an item's derivation:

====== ==== ==================================================================
letter cost edit
====== ==== ==================================================================
``K``  0    keep the turn
``R``  1    give the turn the role that is due, user or assistant
``D``  2    delete the turn; required for blank and repeated turns
``I``  5    insert an empty turn with the role that is due
====== ==== ==================================================================

A truncated turn that stays adds 5. Items wait in an agenda and are popped in order of
turns read, cost and edit letters. Every deduction is monotone and superior in that
order, so an item is final when it is first popped, and the goal, all turns read and no
answer missing, is then reached by its lightest derivation. As turns read come first,
the agenda runs while the turns stream in.

Turns are sorted by conversation and read once. What is held of a conversation is a
digest for each turn, the edit letters, and the texts of turns whose edit isn't settled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
DUE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
KEPT = {"": "su", "s": "u", "u": "a", "a": "u"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: From any item, two insertions and a deletion reach what another one can.
DETOUR = 2 * INSERT + DELETE
SETTLED_EVERY = 64
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Repair:
    """Faults and the lightest repair of one conversation, fed turn by turn."""

    def __init__(self, with_text: bool) -> None:
        self.counts = dict.fromkeys(COUNTS, 0)
        self.seen: set[bytes] = set()
        self.turns: tuple[int, int, int] | None = None
        self.initial: str | None = None
        self.items = self._closed([(0, "", "")])
        self.settled: list[str] = []
        self.state = ""
        self.open: list[tuple[str, str]] = []
        self.digest, self.first = hashlib.sha256(), True
        self.lines: list[str] | None = [] if with_text else None

    @staticmethod
    def _closed(agenda: list[tuple[int, str, str]]) -> dict[str, tuple[int, str]]:
        """Final items for the turns read so far, with all insertions deduced."""
        final: dict[str, tuple[int, str]] = {}
        while agenda:
            cost, audit, last = heappop(agenda)
            if last in final:
                continue
            if final and cost > next(iter(final.values()))[0] + DETOUR:
                break
            final[last] = cost, audit
            heappush(agenda, (cost + INSERT, audit + "I", DUE[last][0]))
        return final

    def _fault(self, role: str, text: str) -> str:
        body = text.rstrip(SPACE)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        again = key in self.seen
        self.seen.add(key)
        return "blank" if not body else "duplicate" if again else "truncated" if body[-1] not in ".!?" else ""

    def read(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            low, high, distinct = self.turns or (turn, turn, 1)
            self.turns = low, turn, distinct + (turn != high)
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = role[:1]
        fault = self._fault(role, text)
        if fault:
            self.counts[fault] += 1
        agenda: list[tuple[int, str, str]] = []
        for last, (cost, audit) in self.items.items():
            heappush(agenda, (cost + DELETE, audit + "D", last))
            if fault not in ("blank", "duplicate"):
                stays = cost + (TRUNCATED if fault else 0)
                heappush(agenda, (stays + REROLE, audit + "R", DUE[last][0]))
                if role and role[0] in KEPT[last]:
                    heappush(agenda, (stays, audit + "K", role[0]))
        self.items = self._closed(agenda)
        self.open.append((role, text))
        if len(self.open) >= SETTLED_EVERY:
            self._settle(commonprefix([audit for _, audit in self.items.values()]))

    def _settle(self, letters: str) -> None:
        """Apply edits on which all items agree, and forget their turns."""
        turns = iter(self.open)
        done = 0
        for letter in letters:
            role, text = ("", "") if letter == "I" else next(turns)
            done += letter != "I"
            if letter == "D":
                continue
            if letter != "K":
                role = DUE[self.state]
            self.state = role[0]
            line = f"{role}:{text}"
            self.digest.update(("" if self.first else "\n").encode() + line.encode("utf-8", "surrogatepass"))
            self.first = False
            if self.lines is not None:
                self.lines.append(line)
        del self.open[:done]
        self.settled.append(letters)
        self.items = {last: (cost, audit[len(letters) :]) for last, (cost, audit) in self.items.items()}

    def finish(self) -> tuple:
        cost, audit = min(self.items[last] for last in ("", "a") if last in self.items)
        self._settle(audit)
        self.counts["cost"] = cost
        if self.turns:
            low, high, distinct = self.turns
            self.counts["gaps"] = high - low + 1 - distinct
        text = () if self.lines is None else ("\n".join(self.lines),)
        return (*self.counts.values(), "".join(self.settled), self.digest.hexdigest(), *text)


def repair_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", with_text: bool = False
) -> DataFrame:
    """Faults and lightest repair of every conversation.

    Returns ``key``; ``gaps`` (turn numbers missing between the first and the last);
    ``blank``, ``duplicate`` and ``truncated`` turns, each counted by its first fault;
    ``illegal`` neighbours; the repair's ``cost`` and ``audit`` (its letters, the least
    of equally cheap ones); ``repaired_sha256``, and with ``with_text`` also ``repaired``,
    of the repaired ``role:text`` lines.

    Turns are read by turn number, NULL first, then by role and text. A NULL role or text
    reads as empty: the first is never kept as it is, the second is blank. Turns with a
    NULL key form one conversation. Other columns are ignored; an empty table gives none.
    """
    rows = turns.select(
        F.col(f"`{key}`").alias("key"),
        F.col(f"`{turn}`").cast("long").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    rows = rows.repartition("key").sortWithinPartitions("key", F.col("turn").asc_nulls_first(), "role", "text")
    names = ["key", *COUNTS, "audit", "repaired_sha256", *(["repaired"] if with_text else [])]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        kinds = [pa.int64()] * len(COUNTS) + [pa.string()] * (len(names) - 1 - len(COUNTS))
        done: list[tuple] = []
        current: Repair | None = None
        now = None

        def table() -> pa.RecordBatch:
            columns = [pa.array(column, k) for column, k in zip(zip(*done), [kind, *kinds])]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for name, number, said_by, said in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or name != now:
                    if current is not None:
                        done.append((now, *current.finish()))
                    current, now = Repair(with_text), name
                current.read(number, said_by, said)
            if len(done) >= 1000:
                yield table()
        if current is not None:
            done.append((now, *current.finish()))
            yield table()

    listed = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} string" for c in names[1 + len(COUNTS) :]])
    found = rows.mapInArrow(repair, f"key {rows.schema['key'].dataType.simpleString()}, {listed}")
    return found.withColumnRenamed("key", key)
