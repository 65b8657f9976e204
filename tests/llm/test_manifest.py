"""Merkle manifest against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from salescast.llm.manifest import dataset_manifest, fold
from salescast.sources.tables import checkpoint_root

SCHEMA = "id long, lang string, text string, root string, tree string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """Root and the siblings of every leaf."""
    beside = [[] for _ in leaves]
    nodes = [(digest, [i]) for i, digest in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for run in (nodes[i : i + 2] for i in range(0, len(nodes), 2)):
            for digest, under in run:
                for i in under:
                    beside[i] += [d for d, u in run if u is not under]
            above.append((_hash(*(d for d, _ in run)), [i for _, u in run for i in u]))
        nodes = above
    return nodes[0][0], beside


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def _check(spark, rows):
    checkpoint_root(spark)
    found = dataset_manifest(spark.createDataFrame(rows, SCHEMA), "id", "lang", ["id", "lang", "text"]).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _leaf(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, upper = _tree([t[0] for t in trees])
    want = []
    for group, (subroot, beside), above in zip(order, trees, upper):
        want += [(row[2], subroot, root, "".join(own + above)) for row, own in zip(sorted(groups[group]), beside)]
    got = [(r.leaf, r.subroot, r.root, r.proof.translate({ord(c): None for c in "<>-"})) for r in found]
    assert sorted(got) == sorted(want)
    assert all(r.folded_root == r.root and fold(_hash("other"), r.proof) != root for r in found)


@pytest.mark.parametrize("size", [1, 2, 3, 1025, 2600])
def test_manifest_matches_plain_trees(spark, size):
    _check(spark, [(i * 3 % size, "en", f"text {i} é", "x", "y") for i in range(size)])


def test_groups_nulls_and_repeated_rows(spark):
    rows = [(i, f"l{i * i % 7}", "same" if i % 3 else None, None, None) for i in range(60)]
    rows += [(5, None, "a", "x", "y"), (None, None, "b", "x", "y"), (None, "", "", "x", "y"), (None, None, None, None, None)] + rows[:20]
    _check(spark, rows)


def test_changed_rows_lead_to_another_root(spark):
    checkpoint_root(spark)
    rows = spark.createDataFrame([(i, "en", f"text {i}", None, None) for i in range(9)], SCHEMA)
    got = dataset_manifest(rows.selectExpr("*", "if(id = 4, 'changed', text) now"), "id", "lang", ["text"], ["now"]).collect()
    assert [r.id for r in got if r.folded_root != r.root] == [4]


def test_empty_dataset(spark):
    checkpoint_root(spark)
    assert dataset_manifest(spark.createDataFrame([], SCHEMA), "id", "lang", ["text"]).count() == 0
