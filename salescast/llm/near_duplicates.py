"""Near-duplicate classes by an inverted index over MinHash signatures.

1. Every text becomes its set of distinct word shingles and a short MinHash
   signature. Texts with equal sets collapse into one representative.
2. Representatives are posted under (coordinate, value) pairs of their
   signature. Two texts that agree in at least ``MATCHES`` coordinates agree in
   one of the first ``COORDINATES - MATCHES + 1``, so only that prefix is posted;
   the others are counted where a pair meets, and lists of one text are skipped.
   Lists too long for pairs are split by a second coordinate in which texts agree.
3. The texts of lists that are still too long, such as large groups of copies, are linked
   by the exact join on n-gram prefixes, which compares them with hubs.
4. Candidates are confirmed on the full shingle sets, and links give components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.components import connected_components
from salescast.llm.overlap_join import text_links
from salescast.llm.samples import picked
from salescast.llm.texts import WordHasher, mixed, shingle_sets

COORDINATES = 16
MATCHES = 5
LONG_LIST = 50


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``(id, shingles, digest, signature)`` of ``docs (id, body)``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        turns = mixed(np.arange(100, 100 + COORDINATES, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            sizes, digests = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            signature = np.zeros((batch.num_rows, COORDINATES), np.int32)
            for row, found in enumerate(shingle_sets(batch.column(1), words, hasher)):
                if len(found):
                    sizes[row] = len(found)
                    digests[row] = mixed(found + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)
                    signature[row] = [(found * turn).min() >> np.uint64(32) for turn in turns] if len(found) > 20_000 else (
                        (found[:, None] * turns).min(axis=0) >> np.uint64(32)
                    ).astype(np.uint32).view(np.int32)
            listed = pa.FixedSizeListArray.from_arrays(pa.array(signature.ravel()), COORDINATES).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(digests), listed], names=["id", "shingles", "digest", "signature"]
            )

    return docs.mapInArrow(sketch, f"id {docs.schema['id'].dataType.simpleString()}, shingles long, digest long, signature array<int>")


def confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The linked ones of ``pairs (a, b)``, by the full shingle sets of their texts."""
    needed = picked(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    rows = pairs.join(needed.select(F.col("id").alias("a"), F.col("body").alias("a_body")), "a")
    rows = rows.join(needed.select(F.col("id").alias("b"), F.col("body").alias("b_body")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            linked = []
            for left, right in zip(shingle_sets(batch.column(2), words, hasher), shingle_sets(batch.column(3), words, hasher)):
                place = np.minimum(np.searchsorted(right, left), len(right) - 1)
                common = int((right[place] == left).sum())
                linked.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return rows.select("a", "b", "a_body", "b_body").mapInArrow(compare, f"a {kind}, b {kind}")


def _shared_lists(postings: DataFrame) -> DataFrame:
    """``postings`` of lists with several texts, and their number as ``many``."""
    return postings.join(postings.groupBy("key").agg(F.count("*").alias("many")).where("many > 1"), "key").checkpoint()


def find_links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between ``sets (id, signature)``, enough to connect every class."""
    # The last byte of each coordinate is enough to leave out pairs; links are confirmed on the texts.
    marked = sets.select("id", "signature", F.transform("signature", lambda value: (value.bitwiseAND(255) - 128).cast("tinyint")).alias("marks"))
    first = marked.select("id", "marks", F.posexplode(F.slice("signature", 1, COORDINATES - MATCHES + 1)).alias("coordinate", "value"))
    rows = _shared_lists(first.select(F.xxhash64("coordinate", "value").alias("key"), "id", "marks", "coordinate"))
    # A frequent shingle alone makes a long list. Linked texts agree in a later coordinate too.
    long = rows.where(F.col("many") > LONG_LIST).groupBy("id", "marks").agg(F.collect_list(F.struct("key", "coordinate")).alias("lists"))
    second = marked.join(long, ["id", "marks"]).checkpoint().select("id", "marks", "signature", F.inline("lists"))
    second = second.select("key", "id", "marks", "coordinate", F.posexplode(F.slice("signature", 1, COORDINATES - MATCHES + 2)).alias("later", "value"))
    closer = _shared_lists(second.where("later > coordinate").select(F.xxhash64("key", "later", "value").alias("key"), "id", "marks"))
    short = rows.drop("coordinate").unionByName(closer).where(F.col("many") <= LONG_LIST)
    agreeing = f"size(filter(zip_with(l.marks, r.marks, (x, y) -> x = y), same -> same)) >= {MATCHES}"
    pairs = short.alias("l").join(short.alias("r"), F.expr(f"l.key = r.key and l.id < r.id and {agreeing}"))
    links = confirm(pairs.select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct().checkpoint(), docs, words, percent)
    crowded = closer.where(F.col("many") > LONG_LIST).select("id").distinct()
    return links if crowded.isEmpty() else links.unionByName(text_links(docs, words, percent, crowded))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row.

    Texts are linked when ``100 * shared shingles >= percent * all shingles``; the
    component is the smallest key reachable, and the row with that key is kept.
    Texts without words (NULL too) are linked with nothing and kept. Rows with a
    NULL key are kept and have no component.
    """
    docs = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("body"))
    drawn = sketches(docs, words).checkpoint()
    some = drawn.where("shingles > 0 and id is not null")
    groups = some.groupBy("digest", "shingles", "signature").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    sets = groups.checkpoint()
    links = find_links(docs.where("id is not null"), sets, words, percent)
    classes = connected_components(links)
    classes = sets.join(classes, "id", "left").select("digest", "shingles", F.coalesce("component", "id").alias("component"))
    rows = drawn.join(classes, ["digest", "shingles"], "left")
    component = F.when(F.col("shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return rows.select(
        F.col("id").alias(key), F.col("shingles").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
