"""Merkle manifest of a dataset, with a proof for every row.

Rows of a group, in key order, are the leaves of a binary tree; the group roots, in
group order, are the leaves of another. Any row can then be checked against one root
digest with the digests beside its path.

Trees are processed time-forward, with each node labelled by its level and place. On the
way up, a priority queue ordered by label hands every digest to its parent just when the
parent is due. On the way down, the reversed sweep hands each node the proof of its
parent, which ends its own. A task holds one block of ``2 ** BLOCK_LEVELS`` leaves.
Between blocks the shuffle is the queue: block roots are the leaves of the next round, so
the largest tree takes a few rounds and no task sees more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LEVELS = 10


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of the columns' texts, each with its byte count before it; NULL is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _joined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _sweep_up(leaves: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The digest ``levels`` above the leaves, and each parent's label and children in
    the order in which they were due."""
    queue = [(0, place, digest) for place, digest in enumerate(leaves)]
    heapify(queue)
    parents: list[tuple[int, int, list[str]]] = []
    while queue[0][0] < levels:
        level, place, digest = heappop(queue)
        children = [digest]
        if queue and queue[0][:2] == (level, place + 1):
            children.append(heappop(queue)[2])
        parents.append((level + 1, place // 2, children))
        heappush(queue, (level + 1, place // 2, _joined(*children)))
    return queue[0][2], parents


def _sweep_down(leaves: int, levels: int, parents: list[tuple[int, int, list[str]]], above: str) -> list[str]:
    """The proof of every leaf, given that of the root."""
    queue = [(-levels, 0, above)]
    for level, place, children in reversed(parents):
        _, _, proof = heappop(queue)
        left, right = (children[0], children[1]) if len(children) == 2 else ("", "")
        for child, step in enumerate([">" + right, "<" + left] if right else ["-"]):
            heappush(queue, (1 - level, -(2 * place + child), step + proof))
    proofs = [""] * leaves
    for _, place, proof in queue:
        proofs[-place] = proof
    return proofs


def fold(digest: str, proof: str) -> str:
    """The root that a leaf digest and its proof lead to."""
    at = 0
    while at < len(proof):
        side, beside = proof[at], proof[at + 1 : at + 65]
        if side == "-":
            digest, at = _joined(digest), at + 1
        else:
            digest, at = (_joined(beside, digest) if side == "<" else _joined(digest, beside)), at + 65
    return digest


def _levels(size: int) -> int:
    return min(BLOCK_LEVELS, (size - 1).bit_length())


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with their ``place`` (from 0) in a total order, counted by ranges in parallel."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("spot", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("spot", 33).alias("part")
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    parts = ranged.groupBy(part).agg(F.count("*").alias("rows")).select("part", before.alias("before"))
    placed = ranged.withColumn("part", part).join(parts, "part")
    return placed.withColumn("place", F.col("before") + F.col("spot").bitwiseAND((1 << 33) - 1)).drop("part", "spot", "before")


def _climb(nodes: DataFrame) -> DataFrame:
    """Root of every block of ``nodes (tree, at, size, digest)`` as a node of the next round."""

    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        size = block["size"][0].as_py()
        root, _ = _sweep_up(block["digest"].to_pylist(), _levels(size))
        above = {"tree": [block["tree"][0].as_py()], "at": [block["at"][0].as_py() >> BLOCK_LEVELS], "size": [-(-size >> BLOCK_LEVELS)], "digest": [root]}
        return pa.table(above)

    blocks = nodes.select("tree", "at", "size", "digest").groupBy("tree", F.shiftright("at", BLOCK_LEVELS))
    return blocks.applyInArrow(climb, "tree long, at long, size long, digest string").checkpoint()


def _descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their proofs and the further columns of ``above (tree, at, proof, ...)``,
    the proofs of their blocks' roots."""
    further = [f for f in above.schema.fields if f.name not in ("tree", "at", "proof")]

    def descend(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        levels = _levels(block["size"][0].as_py())
        _, parents = _sweep_up(block["digest"].to_pylist(), levels)
        proofs = _sweep_down(block.num_rows, levels, parents, root["proof"][0].as_py())
        for field in further:
            block = block.append_column(field.name, pa.array([root[field.name][0].as_py()] * block.num_rows, root[field.name].type))
        return block.append_column("proof", pa.array(proofs, pa.string()))

    listed = lambda fields: "".join(f"{f.name} {f.dataType.simpleString()}, " for f in fields)
    schema = f"{listed(nodes.schema.fields)}{listed(further)}proof string"
    blocks = nodes.groupBy("tree", F.shiftright("at", BLOCK_LEVELS))
    return blocks.cogroup(above.groupBy("tree", "at")).applyInArrow(descend, schema)


def _rounds(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The leaves of every round, and the trees' roots."""
    rounds, roots = [nodes], _climb(nodes)
    while (roots.agg(F.max("size")).first()[0] or 1) > 1:
        rounds.append(roots)
        roots = _climb(roots)
    return rounds, roots


def dataset_manifest(rows: DataFrame, key: str, group: str, columns: Sequence[str], received: Sequence[Column | str] | None = None) -> DataFrame:
    """Digest, roots and proof of every row of a dataset.

    Returns ``key``, ``leaf`` (digest of ``columns``), ``subroot`` (of the row's group),
    ``root`` (of the dataset), ``proof`` and ``folded_root``. The proof lists the digests
    beside the path from leaf to root: ``<`` before one on the left, ``>`` before one on the
    right, ``-`` for a node without a sibling. ``received`` are the columns as they arrived
    elsewhere: ``folded_root`` is the root that their digest leads to, and differs from
    ``root`` if the row was changed. By default it is checked for the row itself.

    Rows with a NULL group form the first tree, a NULL key comes first, rows with equal
    keys are ordered by digest, and an empty dataset has an empty manifest.
    """
    digest = row_digest(columns)
    leaves = rows.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{group}`").alias("group"), digest.alias("digest"), (row_digest(received) if received else digest).alias("claim")
    ).checkpoint()
    placed = _numbered(leaves, ["group", "key", "digest"])
    trees = placed.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    trees = trees.withColumnRenamed("group", "of")
    nodes = placed.join(trees, placed.group.eqNullSafe(trees.of)).select("tree", (F.col("place") - F.col("tree")).alias("at"), "size", "digest", "key", "claim").checkpoint()
    rounds, subroots = _rounds(nodes)

    top = _numbered(subroots.select(F.col("tree").alias("member"), "digest"), ["member"])
    top = top.select(F.lit(0).cast("long").alias("tree"), F.col("place").alias("at"), F.lit(subroots.count()).cast("long").alias("size"), "digest", "member").checkpoint()
    top_rounds, root = _rounds(top)
    above = root.select("tree", "at", F.lit("").alias("proof"), F.col("digest").alias("root"))
    for level in reversed(top_rounds):
        above = _descend(level, above)
        if "member" not in above.columns:
            above = above.select("tree", "at", "proof", "root")
    above = above.select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.col("digest").alias("subroot"), "root").checkpoint()
    for level in reversed(rounds):
        above = _descend(level, above)
        if "key" not in above.columns:
            above = above.select("tree", "at", "proof", "subroot", "root").checkpoint()

    @F.pandas_udf("string")
    def folded(claims, proofs):
        return claims.combine(proofs, fold)

    return above.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof", folded("claim", "proof").alias("folded_root"))
