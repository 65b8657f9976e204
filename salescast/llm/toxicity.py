"""Toxicity: averaged subword embeddings in a linear softmax.

A text is read in windows of a few words. A window's vector is the average of
the embeddings of its character n-grams (3 to 5, across word edges), and a
linear softmax turns it into a toxicity logit. Embeddings and softmax are
trained together in NumPy. A misspelt word shares most n-grams, and so most of
its vector, with the word it stands for. A document's logit is the highest of its
windows, so one insult in a long text isn't averaged away, and plain windows, however
many, add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.samples import bounded_sample
from salescast.llm.texts import code_points, map_texts, text_blocks

BUCKETS = 1 << 18
SIZES = (3, 4, 5)
WINDOW = 12
RATE = 1.0
DECAY = 0.02
FEWEST = 0.01
CONTRAST = 3.0


@dataclass
class ToxicityModel:
    """Embeddings (buckets x dimensions), softmax weights (dimensions x 2) and bias."""

    embeddings: np.ndarray
    softmax: np.ndarray
    bias: float

    def evidence(self) -> np.ndarray:
        """Each bucket's share of a window's logit before averaging."""
        return (self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float32)


def _characters(points: np.ndarray) -> np.ndarray:
    """Lower-case letters and digits; 0 for what stands between words."""
    if not len(points):
        return points.astype(np.int64)
    table = np.zeros(int(points.max()) + 1, np.int64)
    for point in np.flatnonzero(np.bincount(points)):
        char = chr(point)
        if char.isalnum():
            table[point] = ord(char.lower()[0])
    return table[points]


def window_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a block, the window of each, and windows per row."""
    points, offsets = code_points(data, offsets)
    chars = np.concatenate([[0], _characters(points), np.zeros(max(SIZES), np.int64)])
    size = len(points)
    row_end = np.repeat(offsets[1:], np.diff(offsets)) + 1
    opens = (chars[1 : size + 1] > 0) & (chars[:size] == 0)
    begins = offsets[:-1][offsets[:-1] < size]
    opens[begins] = chars[begins + 1] > 0
    before = np.concatenate([[0], np.cumsum(opens)])
    words = np.diff(before[offsets])
    windows = -(-words // WINDOW)
    base = np.concatenate([[0], np.cumsum(windows)])
    rows = np.repeat(np.arange(len(words)), np.diff(offsets))
    window = base[rows] + np.maximum(before[1:] - 1 - before[offsets[:-1]][rows], 0) // WINDOW
    # An n-gram starts at a letter or at the blank before a word and holds no blank inside.
    code, open_, found, at = chars[: size + 1].copy(), np.ones(size + 1, bool), [], []
    place = np.arange(size + 1)
    for n in range(2, max(SIZES) + 1):
        later = chars[n - 1 : n + size]
        if n > 2:
            open_ &= chars[n - 2 : n - 1 + size] > 0
        else:
            open_ &= (chars[: size + 1] > 0) | (later > 0)
        code = code * 1_000_003 + later
        if n in SIZES:
            good = open_[:size] & (place[:size] + n <= row_end + 1) & (words[rows] > 0)
            hashed = code[:size][good] + n
            found.append((((hashed ^ (hashed >> 29)) * 0x2545F4914F6CDD1D) >> 21 & (BUCKETS - 1)).astype(np.int32))
            # the gram's second character lies in the word it belongs to
            at.append(window[np.minimum(place[:size][good], size - 1)].astype(np.int32))
    none = np.zeros(0, np.int32)
    return np.concatenate(found or [none]), np.concatenate(at or [none]), windows


def _pooled(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Highest window logit of each row; minus infinity without one."""
    out = np.full(len(windows), -np.inf)
    some = windows > 0
    if some.any():
        out[some] = np.maximum.reduceat(logits, (np.cumsum(windows) - windows)[some])
    return out


def _count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label that hold a bucket; as bucket ``BUCKETS``, all texts of the label."""
    total = np.zeros((2, BUCKETS + 1), np.int64)
    for batch in batches:
        labels = batch.column(1).to_numpy()
        total[:, BUCKETS] += np.bincount(labels, minlength=2)
        for first, end, data, offsets in text_blocks(batch.column(0)):
            bucket, place, windows = window_grams(data, offsets)
            pairs = np.unique(np.repeat(np.arange(len(windows)), windows)[place] * BUCKETS + bucket)
            np.add.at(total, (labels[first:end][pairs // BUCKETS], pairs % BUCKETS), 1)
    label, bucket = total.nonzero()
    yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(bucket), pa.array(total[label, bucket])], names=["label", "bucket", "n"])


def fit_toxicity_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    bound: int = 800,
    dimensions: int = 8,
    steps: int = 80,
    seed: int = 5,
) -> ToxicityModel:
    """Train on at most about ``bound`` rows of each label (0 or 1), of any length,
    weighted back to the labels' true shares.

    Only n-grams in at least ``FEWEST`` of the toxic texts, and there ``CONTRAST``
    times as often as in others, learn at all, so that single mislabelled texts
    aren't learnt by heart. Executors read the texts; the driver gets the windows
    with such n-grams, and one that stands for all plain windows of a text.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("body"), F.col(label).cast("int").alias("label"))
    rows = rows.where(F.col("label").isin(0, 1) & F.col("body").isNotNull())
    shares = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    chance = np.random.default_rng(seed)
    softmax = chance.normal(0, 0.5, (dimensions, 2))
    table = chance.normal(0, 0.01, (BUCKETS, dimensions))
    if len(shares) < 2:
        return ToxicityModel(table * 0, softmax, 4.0 if 1 in shares else -4.0)
    sample = bounded_sample(rows, "label", bound)
    found = sample.select("body", "label").mapInArrow(_count_holders, "label long, bucket long, n long")
    found = found.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros((2, BUCKETS + 1))
    holders[found["label"].to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
    held = np.maximum(holders[:, BUCKETS], 1)
    clean, toxic = holders[:, :BUCKETS] / held[:, None]
    learns = (toxic >= max(FEWEST, 3 / held[1])) & (toxic >= CONTRAST * clean)
    shared = labelled.sparkSession.sparkContext.broadcast(learns)

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, _, data, offsets in text_blocks(batch.column(0)):
                bucket, place, windows = window_grams(data, offsets)
                size = np.bincount(place, minlength=int(windows.sum())).astype(np.int32)
                own = np.flatnonzero(shared.value[bucket])
                own = own[np.argsort(place[own], kind="stable")]
                bounds = np.searchsorted(place[own], np.concatenate([[0], np.cumsum(windows)]))
                for count, first, end in zip(windows, bounds, bounds[1:]):
                    kept, at = np.unique(place[own[first:end]], return_inverse=True)
                    out.append((*(x.astype(np.int32).tobytes() for x in (bucket[own[first:end]], at, size[kept])), int(count) - len(kept)))
            columns = list(zip(*out)) or [[]] * 4
            kinds = [*[pa.binary()] * 3, pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[*batch.schema.names[1:], "bucket", "at", "sizes", "plain"],
            )

    keep = {"key": F.col("key"), "label": F.col("label")}
    read = map_texts(sample, "body", keep, telling, "bucket binary, at binary, sizes binary, plain long").orderBy("key").toArrow()
    bucket, at, sizes = ([np.frombuffer(x, np.int32) for x in read[name].to_pylist()] for name in ("bucket", "at", "sizes"))
    plain = read["plain"].to_numpy()
    copies = np.concatenate([np.append(np.ones(len(x)), [n] if n else []) for x, n in zip(sizes, plain)])
    sizes = [np.append(x, [1] if n else []) for x, n in zip(sizes, plain)]
    windows = np.array([len(x) for x in sizes])
    place = np.concatenate([x + before for x, before in zip(at, np.cumsum(windows) - windows)])
    y = read["label"].to_numpy().astype(float)
    weight = np.where(y > 0, shares[1] / held[1], shares[0] / held[0])
    return train(np.concatenate(bucket), place, np.concatenate(sizes), copies, windows, y, weight, table * learns[:, None], softmax, steps)


def train(
    bucket: np.ndarray,
    place: np.ndarray,
    size: np.ndarray,
    copies: np.ndarray,
    windows: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray,
    table: np.ndarray,
    softmax: np.ndarray,
    steps: int,
) -> ToxicityModel:
    """Gradient descent on embeddings, softmax and bias together.

    ``place`` is the window of each n-gram's ``bucket``. ``size`` counts the n-grams of
    each window and ``copies`` the windows that it stands for; ``windows`` are those of
    each text. The whole table moves by one common rate, so n-grams that many toxic
    texts share grow. Training takes the soft maximum over a text's windows, so that all
    of them can learn before one stands out.
    """
    weight = weight * (windows > 0)
    weight = weight / max(weight.sum(), 1e-9)
    rows_of = np.repeat(np.arange(len(windows)), windows)
    some = windows > 0
    starts, pooled = (np.cumsum(windows) - windows)[some], np.full(len(windows), -np.inf)
    bias, pace = -6.0, 0.0
    for _ in range(steps):
        side = softmax[:, 1] - softmax[:, 0]
        logits = np.bincount(place, (table @ side)[bucket], len(size)) / size + bias + np.log(copies)
        pooled[some] = np.logaddexp.reduceat(logits, starts)
        error = weight * (1 / (1 + np.exp(-np.clip(pooled, -60, 60))) - y)
        pull = error[rows_of] * np.exp(logits - pooled[rows_of])
        each = np.bincount(bucket, (pull / size)[place], BUCKETS)
        slope = table.T @ each
        pace = 0.9 * pace + each / max(np.abs(each).max(), 1e-12)
        table = table * (1 - DECAY) - RATE * np.outer(pace, side / np.linalg.norm(side))
        softmax = softmax - 0.02 * np.column_stack([-slope, slope]) / max(np.abs(slope).max(), 1e-12)
        bias -= 0.5 * np.sign(pull.sum()) * min(1.0, 20 * abs(pull.sum()))
    return ToxicityModel(table, softmax, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """``keep`` columns and ``score``, the probability that the text is toxic.

    NULL, empty and wordless texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.evidence(), model.bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence, bias = shared.value
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, end, data, offsets in text_blocks(batch.column(0), 1 << 20):
                bucket, place, windows = window_grams(data, offsets)
                total = int(windows.sum())
                size = np.maximum(np.bincount(place, minlength=total), 1)
                logits = np.bincount(place, evidence[bucket], total) / size + bias
                pooled = _pooled(logits, windows)
                out[first:end] = np.where(windows > 0, 1 / (1 + np.exp(-np.clip(pooled, -60, 60))), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(out)], names=[*batch.schema.names[1:], "score"])

    return map_texts(docs, text, keep, score, "score double")
