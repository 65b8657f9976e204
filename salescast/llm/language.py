"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every character n-gram (1 to 3 characters, lower-cased letters, everything else
a blank) falls into one of a fixed number of buckets. Training counts buckets
per language in parallel and sums the counts; the log-probability matrix
(buckets x languages) has a fixed size and is broadcast. Scoring gathers the
matrix rows of a whole block of texts at once and sums them by document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.samples import bounded_sample
from salescast.llm.texts import code_points, map_texts, row_sums, text_blocks

BUCKETS = 1 << 16
LONGEST = 3
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages in column order, bucket log-probabilities and log-priors."""

    languages: list[str]
    matrix: np.ndarray
    priors: np.ndarray


def _letters(points: np.ndarray) -> np.ndarray:
    """Lower-case letters as they are, every other character 0."""
    if not len(points):
        return points.astype(np.int64)
    table = np.zeros(int(points.max()) + 1, np.int64)
    for point in np.flatnonzero(np.bincount(points)):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table[points]


def _grams(letters: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the n-grams of each length, with the mask of valid positions."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    place = np.arange(len(letters))
    code = np.zeros(len(letters), np.int64)
    for n in range(1, LONGEST + 1):
        later = np.zeros(len(letters), np.int64)
        later[: len(letters) - n + 1] = letters[n - 1 :]
        code = code * 1_000_003 + later + n
        bucket = ((code ^ (code >> 17)) * 0x2545F491) >> 8 & (BUCKETS - 1)
        some = letters > 0 if n == 1 else (letters > 0) | (later > 0)
        yield bucket, some & (place + n <= ends)


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    bound: int = 5000,
    smoothing: float = 0.5,
) -> LanguageModel:
    """Fit on at most about ``bound`` documents of each language.

    Rows with a NULL or empty language are left out. Without any row the model
    has no language and every text scores as undetermined.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("body"), F.col(lang).alias("tongue"))
    rows = bounded_sample(rows.where(F.length("tongue") > 0), "tongue", bound)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            tongues = np.array(batch.column(1).to_pylist(), object)
            for first, end, data, offsets in text_blocks(batch.column(0)):
                points, offsets = code_points(data, offsets)
                letters, sizes = _letters(points), np.diff(offsets)
                grams = list(_grams(letters, offsets))
                for tongue in set(tongues[first:end]):
                    own = np.repeat(tongues[first:end] == tongue, sizes)
                    total = held.setdefault(tongue, np.zeros(BUCKETS + 1))
                    total[BUCKETS] += int((tongues[first:end] == tongue).sum())
                    for bucket, valid in grams:
                        total[:BUCKETS] += np.bincount(bucket[valid & own], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict(
            {"tongue": pa.array(list(held), pa.string()), "counts": pa.array([x.tobytes() for x in held.values()], pa.binary())}
        )

    parts = rows.select("body", "tongue", "key").repartition(8, "key").mapInArrow(count, "tongue string, counts binary")
    totals: dict[str, np.ndarray] = {}
    for row in parts.toLocalIterator():
        totals[row[0]] = totals.get(row[0], 0) + np.frombuffer(bytes(row[1]))
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    counts = np.stack([totals[x] for x in languages], axis=1)
    grams = counts[:BUCKETS] + smoothing
    return LanguageModel(
        languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.log(counts[BUCKETS] / counts[BUCKETS].sum())
    )


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """Predicted language and its posterior probability for every row.

    ``keep`` names the columns to carry over. NULL, empty and letterless texts
    give ``und`` with score 0. Each n-gram's evidence counts in full, so long
    texts score close to 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.matrix, model.priors))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, matrix, priors = shared.value
        for batch in batches:
            best = np.full(batch.num_rows, -1)
            sure = np.zeros(batch.num_rows)
            for first, end, data, offsets in text_blocks(batch.column(0), 1 << 20):
                points, offsets = code_points(data, offsets)
                letters = _letters(points)
                known = row_sums(letters > 0, offsets) > 0
                if not languages or not known.any():
                    continue
                total = np.tile(priors, (end - first, 1))
                for bucket, valid in _grams(letters, offsets):
                    rows = np.concatenate([[0], np.cumsum(valid)])[offsets]
                    total += row_sums(matrix[bucket[valid]], rows)
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                best[first:end] = np.where(known, total.argmax(axis=1), -1)
                sure[first:end] = np.where(known, odds.max(axis=1) / odds.sum(axis=1), 0.0)
            names = [languages[i] if i >= 0 else UNDETERMINED for i in best]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names, pa.string()), pa.array(sure)], names=[*batch.schema.names[1:], "lang_pred", "score"]
            )

    return map_texts(docs, text, keep, score, "lang_pred string, score double")
