"""Exact Jaccard join of texts on word n-grams, by prefixes of token combinations.

**Index.** The n-grams of a text are put in one order: rare ones first, then frequent
ones. Texts that are linked differ in a limited number of n-grams, so a long enough
prefix of each must hold something in common. Rare n-grams are posted alone. Frequent
ones fall into small classes by hash and are posted in pairs of one class. A class of
``n`` then guards against ``n - 1`` differences, so the prefix is extended until its rare
n-grams and classes guard against all that a link allows. Which n-grams are frequent is
read from counts of hash values over all texts. A wrong guess costs time, never a link.

**Verification.** In short lists, texts that share enough keys with the first of the list
are compared with it. Of the other pairs, only those that no links connect yet are looked at,
so that pairs don't grow with the square of a group. In long lists, all texts of similar size
are compared with a hub, the text that meets most others. A text linked to its hub needs no
further links, except to texts that aren't. To find those, every text is described by its difference from the hub. Differences of linked
texts overlap, unless both texts are linked to the hub, so they are posted in turn. Their
lists hold a small part of a group. Those with few unlinked texts are compared pair by
pair, on the differences alone; others get a hub of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.components import connected_components
from salescast.llm.samples import picked
from salescast.llm.texts import WordHasher, mixed, shingle_sets

#: Counters of n-grams, a power of two. With more of them, rare n-grams are told from frequent ones in larger corpora.
COUNTERS = 1 << 20
#: An n-gram is frequent if its counter is this many times the mean, and this much more.
FREQUENT = (4, 50)
#: Texts of fewer n-grams than two to this power post frequent n-grams alone.
PAIRED_FROM = 5
#: Texts of a list whose unconnected pairs are all looked at; longer lists get a hub.
SHORT = 32
#: Unlinked texts of a hub's list that are still compared with all others in it.
FEW = 500

_HASH = np.uint64((1 << 56) - 1)


def count_ngrams(docs: DataFrame, words: int) -> np.ndarray:
    """How often each hash value of ``COUNTERS`` occurs among the n-grams of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(), np.zeros(COUNTERS, np.int64)
        held: list[np.ndarray] = []
        many = 0
        for batch in batches:
            for found in shingle_sets(batch.column(0), words, hasher):
                held.append(_counter(found))
                many += len(found)
                if many > COUNTERS:
                    counts += np.bincount(np.concatenate(held), minlength=COUNTERS)
                    held, many = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=COUNTERS)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some])], names=["value", "times"])

    total = np.zeros(COUNTERS, np.int64)
    found = docs.select("body").mapInArrow(count, "value int, times long").groupBy("value").agg(F.sum("times").alias("times")).toArrow()
    total[found["value"].to_numpy()] = found["times"].to_numpy()
    return total


def _counter(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(65 - COUNTERS.bit_length())).astype(np.int64)


def ngram_ranks(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Rank by frequency of each hash value, from 0 to 127, and the first frequent rank."""
    mean = max(counts.mean(), 1.0)
    rank = lambda count: np.clip(16 * np.log2(np.maximum(count, 1) / mean) + 32, 0, 127).astype(np.uint8)
    times, more = FREQUENT
    return rank(counts), int(rank(times * counts.mean() + more)) + 1


def ordered(found: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """N-grams as numbers that sort by frequency; the top bit stays free."""
    return np.sort(found & _HASH | ranks[_counter(found)].astype(np.uint64) << np.uint64(56))


def _classes(level: int, percent: int) -> int:
    """Number of classes of frequent n-grams for texts of ``2 ** level`` n-grams and more."""
    return max(1, 3 * (percent << level) // 400)


def prefix_keys(found: np.ndarray, frequent: int, percent: int) -> np.ndarray:
    """Keys under which a text with the ordered n-grams ``found`` is posted."""
    size = len(found)
    needed = size + (-percent * size) // 100 + 1
    first = int(np.searchsorted(found, np.uint64(frequent << 56)))
    if first >= needed:
        return mixed(found[:needed])
    keys, held = [mixed(found[:first])], found[first:]
    needed -= first
    smallest, largest = -(-percent * size // 100), 100 * size // percent
    for level in range(smallest.bit_length() - 1, largest.bit_length()):
        salt = np.uint64(level + 1)
        if level < PAIRED_FROM:
            keys.append(mixed(held[:needed] + salt))
            continue
        group = held % np.uint64(_classes(level, percent))
        order = np.lexsort((held, group))
        group, tokens = group[order], held[order]
        guarded = np.cumsum(np.concatenate([[False], group[1:] == group[:-1]]))
        end = int(np.searchsorted(guarded, needed)) + 1
        group, tokens = group[:end], tokens[:end]
        apart = 1
        while apart < end and (same := group[apart:] == group[:-apart]).any():
            keys.append(mixed(mixed(tokens[:-apart][same] + salt) + tokens[apart:][same]))
            apart += 1
    return np.concatenate(keys)


def posted_texts(docs: DataFrame, ranks: Broadcast, frequent: int, words: int, percent: int) -> DataFrame:
    """``(id, shingles, digest, check, single, keys)`` of ``docs (id, body)``.

    ``single`` tells that no key stands for a pair of n-grams. Texts without words have no keys.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes, digests, single, keys = [], [], [], []
            for found in shingle_sets(batch.column(1), words, hasher):
                sizes.append(len(found))
                digests.append([mixed(found + np.uint64(turn)).sum(dtype=np.uint64) for turn in (1, 2)])
                keys.append(prefix_keys(ordered(found, ranks.value), frequent, percent) if len(found) else found)
                single.append(len(keys[-1]) == len(found) + (-percent * len(found)) // 100 + 1)
            digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]), pa.array(single, pa.bool_()), _listed(keys)],
                names=["id", "shingles", "digest", "check", "single", "keys"],
            )

    return docs.mapInArrow(post, f"id {docs.schema['id'].dataType.simpleString()}, shingles long, digest long, check long, single boolean, keys array<long>")


def _listed(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.uint64).view(np.int64)))


def _difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """What two arrays don't share. What only ``right`` has is inverted, so that it comes last,
    the most frequent first."""
    both = np.concatenate([left, ~right])
    plain = np.minimum(both, ~both)
    order = np.argsort(plain, kind="stable")
    twice = plain[order][1:] == plain[order][:-1]
    alone = np.ones(len(both), bool)
    alone[order[1:][twice]] = alone[order[:-1][twice]] = False
    return np.sort(both[alone])


def _member(apart: np.ndarray, size: int, hub_size: int, family: int, percent: int) -> tuple[bool, np.ndarray, int]:
    """Whether a text is linked to its hub, the keys that its difference is posted under,
    and how many of them can meet those of texts that aren't linked to the hub.

    Take an unlinked text and another that is linked to it. Their differences from the hub
    overlap. About half of the other's is shared, so half of it is posted. Of the unlinked
    text's, ``size * (100 - percent) / percent`` n-grams at most aren't shared, which is
    less than half only if the other is unlinked too.
    """
    allowed, total, many = 100 - percent, 100 + percent, len(apart)
    linked = total * many <= allowed * (size + hub_size)
    half = (total * many + allowed * (size - hub_size)) // (2 * total) + 1
    posted = half if linked else min(many, size * allowed // percent + 1)
    keys = mixed(apart[: max(posted, 0)] + np.uint64(family & (1 << 64) - 1))
    return linked, keys, min(len(keys), half)


def _members(rows: list[tuple], ids: pa.Array, hubs: pa.Array, families: pa.Array) -> pa.RecordBatch:
    linked, joined, sizes, apart, keys, half = zip(*rows) if rows else [()] * 6
    columns = [pa.array(linked, pa.bool_()), pa.array(joined, pa.bool_()), pa.array(sizes, pa.int64()), _listed(list(apart)), _listed(list(keys)), pa.array(half, pa.int64())]
    return pa.RecordBatch.from_arrays([ids, hubs, families, *columns], names=["a", "b", "family", "linked", "joined", "size", "apart", "keys", "half"])


def _schema(kind: str) -> str:
    return f"a {kind}, b {kind}, family long, linked boolean, joined boolean, size long, apart array<long>, keys array<long>, half long"


def _compare_texts(pairs: DataFrame, docs: DataFrame, ranks: Broadcast, words: int, percent: int) -> DataFrame:
    """Members of the families of ``pairs (a, b, family, alone)``: texts ``a`` seen from hub ``b``.

    A member that is ``alone`` with its hub gets no difference.
    """
    needed = picked(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    rows = pairs.join(needed.select(F.col("id").alias("a"), F.col("body").alias("a_body")), "a")
    rows = rows.join(needed.select(F.col("id").alias("b"), F.col("body").alias("b_body")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, none = WordHasher(), np.zeros(0, np.uint64)
        for batch in batches:
            a, b, family, alone, text, hub_text = batch.columns
            found: list[tuple] = []
            # The rows of a hub follow each other, so its text is cut once.
            heads = [i for i in range(len(b)) if not i or b[i] != b[i - 1] or not hub_text[i].equals(hub_text[i - 1])]
            hub_sets, right, turn = shingle_sets(hub_text.take(pa.array(heads, pa.int64())), words, hasher), none, set(heads)
            for i, (left, own, single) in enumerate(zip(shingle_sets(text, words, hasher), family.to_pylist(), alone.to_pylist())):
                right = ordered(next(hub_sets), ranks.value) if i in turn else right
                apart = _difference(ordered(left, ranks.value), right)
                linked, keys, half = _member(apart, len(left), len(right), own, percent)
                found.append((linked, linked, len(left), *((none, none, 0) if single else (apart, keys, half))))
            yield _members(found, a, b, family)

    rows = rows.select("a", "b", "family", "alone", "a_body", "b_body")
    return rows.mapInArrow(compare, _schema(pairs.schema["a"].dataType.simpleString()))


def _compare_differences(pairs: DataFrame, percent: int) -> DataFrame:
    """The same for ``pairs (a, b, family, x, y)`` whose members ``x`` and ``y`` share a hub."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for family, x, y in zip(*(column.to_pylist() for column in batch.columns[2:])):
                left, right = (np.array(side["apart"], np.int64).view(np.uint64) for side in (x, y))
                apart = _difference(left, right)
                linked, keys, half = _member(apart, x["size"], y["size"], family, percent)
                found.append((linked, x["joined"] or linked and y["joined"], x["size"], apart, keys, half))
            yield _members(found, *batch.columns[:3])

    return pairs.select("a", "b", "family", "x", "y").mapInArrow(compare, _schema(pairs.schema["a"].dataType.simpleString()))


def _pairwise(lists: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links in ``lists`` of members that aren't linked to their hub. All members that
    joined the same text need only one link from each other text."""
    close = f"{100 + percent} * abs(l.many - r.many) <= {100 - percent} * (l.size + r.size)"
    open_pair = "not (l.joined and r.joined) and (r.linked or l.near and r.near and l.a < r.a)"
    met = lists.where("not linked").alias("l").join(lists.alias("r"), F.expr(f"l.key = r.key and l.a != r.a and {open_pair} and {close}"))
    met = met.select("l.family", F.col("l.a").alias("a"), F.col("r.a").alias("b")).distinct().checkpoint()
    members = picked(members, met.select("family", F.explode(F.array("a", "b")).alias("a")))
    side = lambda name: members.select("family", F.col("a").alias(name), F.struct("size", "apart", "joined").alias(f"{name}_side"))
    shared = "size(array_intersect(a_side.apart, b_side.apart))"
    exact = f"{100 + percent} * (size(a_side.apart) + size(b_side.apart) - 2 * {shared}) <= {100 - percent} * (a_side.size + b_side.size)"
    linked = met.join(side("a"), ["family", "a"]).join(side("b"), ["family", "b"]).where(exact)
    return linked.groupBy("family", "a", F.when(~F.col("b_side.joined"), F.col("b")).alias("other")).agg(F.min("b").alias("b")).select("a", "b")


def _distinct_lists(short: DataFrame) -> DataFrame:
    """``short`` with one of all lists that hold the same texts, and their number as ``weight``.

    Every n-gram of a shared passage makes such a list.
    """
    sums = [F.sum(F.shiftright(F.xxhash64("id", F.lit(turn)), 16)).alias(f"sum_{turn}") for turn in (1, 2)]
    lists = short.groupBy("key").agg(F.count("*").alias("texts"), *sums)
    lists = lists.groupBy("texts", "sum_1", "sum_2").agg(F.min("key").alias("key"), F.count("*").alias("weight"))
    return short.join(lists.select("key", "weight"), "key")


def _close(left: str, right: str, percent: int) -> str:
    return f"100 * least({left}.shingles, {right}.shingles) >= {percent} * greatest({left}.shingles, {right}.shingles)"


def _likely(met: DataFrame, crowded: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``met (l, r)``, with the number of lists they share as ``l.weight``, that share enough keys.

    All n-grams that two texts share are in both prefixes or beyond one of them. So if the
    prefixes share too few, counting those in ``crowded`` lists as shared, there is no link.
    """
    pairs = met.groupBy(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
    pairs = pairs.agg(F.sum("l.weight").alias("shared"), F.first(F.struct(F.expr("l.single and r.single").alias("single"), "l.shingles", F.col("r.shingles").alias("others"))).alias("of"))
    for side in ("a", "b"):
        pairs = pairs.join(crowded.select(F.col("id").alias(side), F.col("lists").alias(f"{side}_lists")), side, "left")
    beyond = f"greatest({percent} * of.shingles + 99, {percent} * of.others + 99) div 100 - 1"
    shared = "shared + least(coalesce(a_lists, 0), coalesce(b_lists, 0))"
    pairs = pairs.where(f"not of.single or {100 + percent} * ({shared} + {beyond}) >= {percent} * (of.shingles + of.others)")
    return pairs.select("a", "b", F.lit(0).cast("long").alias("family"), F.lit(True).alias("alone"))


def _first_pairs(short: DataFrame, percent: int) -> DataFrame:
    """Every text of a short list beside the smallest id of that list."""
    first = short.groupBy("key").agg(F.min(F.struct("id", "shingles", "single")).alias("r"))
    return short.join(first, "key").select(F.struct("id", "shingles", "single", "weight").alias("l"), "r").where(f"l.id != r.id and {_close('l', 'r', percent)}")


def _open_pairs(short: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """All pairs of short lists but those that the components ``known`` already connect."""
    short = short.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return short.alias("l").join(short.alias("r"), F.expr(f"l.key = r.key and l.id < r.id and l.component != r.component and {_close('l', 'r', percent)}"))


def overlap_links(lists: DataFrame, docs: DataFrame, ranks: Broadcast, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all linked texts which share a key of
    ``lists (key, id, shingles, single)``."""
    lists = lists.repartition("key")
    several = lambda rows: rows.withColumn("many", F.count("*").over(Window.partitionBy("key"))).where("many > 1")
    rows = several(lists).checkpoint()
    # Sizes of linked texts lie in one band or in neighbouring ones, so in long lists each
    # text joins two. Bands are a little wider than a link allows, for rounding.
    band = F.floor(F.log("shingles") / (-1.001 * math.log(percent / 100))) if percent < 100 else F.col("shingles")
    banded = rows.where(F.col("many") > SHORT).withColumn("band", F.explode(F.array(band, band + 1)))
    banded = several(banded.select(F.xxhash64("key", "band").alias("key"), "id", "shingles", "single")).checkpoint()
    crowded = banded.where(F.col("many") > SHORT)
    short = _distinct_lists(rows.unionByName(banded).where(F.col("many") <= SHORT)).checkpoint()
    held = crowded.groupBy("id").agg(F.count("*").alias("lists"))
    rows = crowded.select("key", "id", "many").distinct()
    company = -F.sum("many").over(Window.partitionBy("id"))
    hubs = rows.withColumn("company", company).groupBy("key").agg(F.min(F.struct("company", "id")).alias("hub"))
    pairs = rows.join(hubs, "key").select(F.col("id").alias("a"), F.col("hub.id").alias("b")).where("a != b").distinct()
    families = pairs.groupBy("b").agg((F.count("*") == 1).alias("alone"))
    pairs = pairs.join(families, "b").select("a", "b", F.xxhash64("b").alias("family"), "alone")
    pairs = pairs.unionByName(_likely(_first_pairs(short, percent), held, percent)).checkpoint()
    members = _compare_texts(pairs, docs, ranks, words, percent).checkpoint()
    known = connected_components(members.where("linked").select("a", "b"))
    rest = _likely(_open_pairs(short, known, percent), held, percent).checkpoint()
    found = [_compare_texts(rest, docs, ranks, words, percent).where("linked").select("a", "b").checkpoint()]
    while True:
        found.append(members.where("linked").select("a", "b"))
        posted = members.select("family", "a", "linked", "joined", "size", F.size("apart").alias("many"), "half", F.posexplode("keys").alias("place", "key"))
        posted = posted.withColumn("near", F.col("place") < F.col("half")).drop("half", "place")
        # A list matters if a text in it isn't yet linked and another could link it.
        counts = [F.count_if(~F.col("joined")).alias("open"), F.count_if(~F.col("linked")).alias("far"), F.count_if("near").alias("nearby"), F.count("*").alias("rows")]
        sizes = posted.groupBy("key").agg(*counts).where("rows > 1 and nearby > 0 and open > 0 and far > 0")
        lists = posted.join(sizes, "key").checkpoint()
        if lists.isEmpty():
            break
        found.append(_pairwise(lists.where(F.col("far") <= FEW), members, percent).checkpoint())
        long = lists.where(F.col("far") > FEW)
        if long.isEmpty():
            break
        hubs = long.groupBy("key").agg(F.min(F.struct("many", "a")).alias("hub"))
        pairs = long.join(hubs, "key").select("family", "a", F.col("hub.a").alias("b"), "key").where("a != b")
        side = lambda name, held: members.select("family", F.col("a").alias(name), F.struct("size", "joined", "apart").alias(held))
        pairs = pairs.join(side("a", "x"), ["family", "a"]).join(side("b", "y"), ["family", "b"])
        # The members of a list share one difference, which the next hub no longer has:
        # lists shrink with every turn.
        members = _compare_differences(pairs.withColumn("family", F.col("key")), percent).checkpoint()
    return reduce(DataFrame.unionByName, found)


def text_links(docs: DataFrame, words: int, percent: int, among: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all linked texts of ``docs (id, body)`` among some ids.

    Texts with equal n-grams should come in once.
    """
    some = picked(docs, among)
    ranks, frequent = ngram_ranks(count_ngrams(some, words))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    posted = posted_texts(some, shared, frequent, words, percent).checkpoint()
    return overlap_links(posted.select("id", "shingles", "single", F.explode("keys").alias("key")), docs, shared, words, percent)


def overlap_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row.

    Two texts are linked when ``100 * shared n-grams >= percent * all n-grams``; the
    component is the smallest key reachable by links. A text with fewer than ``words``
    words has its whole word sequence as one n-gram. Texts without words (NULL too) are
    linked with nothing. Rows with a NULL key have no component; rows with equal keys are
    one document with several texts. Other columns are ignored.
    """
    docs = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("body"))
    ranks, frequent = ngram_ranks(count_ngrams(docs, words))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    posted = posted_texts(docs, shared, frequent, words, percent).checkpoint()
    some = posted.where("shingles > 0 and id is not null")
    sets = some.groupBy("digest", "check").agg(F.min("id").alias("id")).checkpoint()
    lists = picked(some, sets).select("id", "shingles", "single", F.explode("keys").alias("key"))
    components = connected_components(overlap_links(lists, docs.where("id is not null"), shared, words, percent))
    classes = sets.join(components, "id", "left").select("digest", "check", F.coalesce("component", "id").alias("component"))
    rows = posted.join(classes, ["digest", "check"], "left")
    component = F.when(F.col("shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return rows.select(F.col("id").alias(key), F.col("shingles").alias("n_shingles"), F.when(F.col("id").isNotNull(), component).alias("component_id"))
