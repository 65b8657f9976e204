"""N-gram join against comparing all pairs of sets.

All texts are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from salescast.llm import overlap_join, samples
from salescast.llm.overlap_join import overlap_classes
from salescast.sources.tables import checkpoint_root

ODD = [None, "", " \t\n", "one", "ONE", "two words", "two  Words", "é " * 30, "É " * 30, "x" * 5000]


def _set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def _brute(texts, words, percent):
    sets = [_set(t, words) for t in texts]
    least = list(range(len(texts)))

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if one and sets[j] and 100 * shared >= percent * (len(one) + len(sets[j]) - shared):
                a, b = sorted((root(i), root(j)))
                least[b] = a
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def _copies(chance, base, many, most):
    """Copies of a text with up to ``most`` words replaced, left out or added."""
    for _ in range(many):
        words = list(base)
        for _ in range(chance.randrange(most)):
            at = chance.randrange(len(words))
            words[at : at + chance.randrange(2)] = [f"n{chance.randrange(40)}"] * chance.randrange(2)
        yield " ".join(words)


@pytest.mark.parametrize("few,frequent,words,percent", [(500, (4, 50), 5, 80), (6, (0, 3), 5, 80), (10, (0, 20), 3, 85), (500, (0, 5), 2, 50), (0, (0, 0), 1, 100)])
def test_components_match_all_pairs(spark, monkeypatch, few, frequent, words, percent):
    """Small limits take groups of near copies through pairs of n-grams and several hubs."""
    checkpoint_root(spark)
    monkeypatch.setattr(overlap_join, "FEW", few)
    monkeypatch.setattr(overlap_join, "SHORT", min(few, 8))
    monkeypatch.setattr(overlap_join, "FREQUENT", frequent)
    chance = random.Random(percent + few)
    texts = ODD + ["w1 w2 w3 w4 w5 w6"] * 3
    for size, many, most in ((150, 120, 14), (40, 80, 5), (12, 40, 3), (300, 60, 40), (6, 20, 2)):
        texts += _copies(chance, [f"w{chance.randrange(3000)}" for _ in range(size)], many, most)
    passage = [f"p{i}" for i in range(60)]
    texts += [" ".join(passage + [f"w{chance.randrange(3000)}" for _ in range(chance.randrange(40))]) for _ in range(60)]
    chance.shuffle(texts)
    rows = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)], "doc_id long, text string, body string, key int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_classes(rows, words=words, percent=percent).collect()}
    assert [got[i] for i in range(len(texts))] == _brute(texts, words, percent)


def test_null_and_repeated_keys_and_empty_tables(spark):
    checkpoint_root(spark)
    text = " ".join(f"w{i}" for i in range(50))
    rows = spark.createDataFrame([(3, text), (3, "other words"), (None, text), (5, text + " end"), (1, None)], "doc_id long, text string")
    got = sorted(map(tuple, overlap_classes(rows).collect()), key=str)
    assert got == sorted([(3, 46, 3), (3, 1, 3), (None, 46, None), (5, 47, 3), (1, 0, 1)], key=str)
    assert overlap_classes(rows.limit(0)).count() == 0


def test_many_picked_keys_shuffle_no_rows(spark, monkeypatch):
    checkpoint_root(spark)
    monkeypatch.setattr(samples, "BROADCAST_KEYS", 10)
    rows = spark.range(5000).withColumn("body", F.lit("text"))
    found = samples.picked(rows, spark.range(0, 5000, 50))
    assert {r.id for r in found.collect()} >= set(range(0, 5000, 50)) and found.count() < 110
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
