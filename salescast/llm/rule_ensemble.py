"""Quality classifier: a sparse ensemble of rules over text statistics.

Small regression trees are grown on statistics of a bounded labelled sample.
Every path from a root becomes a rule, a conjunction of threshold tests, and a
logistic regression with an L1 penalty gives most rules weight zero. What is
left is compiled into one Spark column expression over the statistics, so the
decision runs in the JVM and can be read and audited as SQL.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.samples import bounded_sample
from salescast.llm.texts import WordHasher, lower_ascii, map_texts, row_sums, text_blocks, word_bounds

STATISTICS = (
    "words", "word_length", "long_words", "symbols", "exclamations", "capitals", "digits", "pipes",
    "echoed_words", "distinct_words", "repeated_lines", "marked_words",
)


def _repeats(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each key already occurred earlier in its row."""
    order = np.lexsort((np.arange(len(keys)), keys, rows))
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    return found


def text_statistics(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """One row of ``STATISTICS`` per text of a block; empty texts give zeros."""
    count = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    starts, ends, words = word_bounds(data, offsets)
    some, rows = np.maximum(words, 1), np.repeat(np.arange(count), words)
    share = lambda found: row_sums(found, offsets) / size
    among = lambda found: np.bincount(rows, found, count) / some

    table = np.zeros(256, np.uint8)
    table[list(b"#*$%&|<>")] = 1
    symbols = table[data]
    keys = hasher(lower_ascii(data), starts, ends)
    echoed = np.zeros(len(keys), bool)
    echoed[1:] = (keys[1:] == keys[:-1]) & (rows[1:] == rows[:-1])

    breaks = data == 10
    firsts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(breaks) + 1]))
    firsts = firsts[firsts < len(data)]
    lasts = np.concatenate([firsts[1:], [len(data)]])[: len(firsts)]
    lines = hasher(data, firsts, lasts - ((lasts > firsts) & breaks[np.maximum(lasts - 1, 0)]))
    line_rows = np.searchsorted(offsets, firsts, "right") - 1
    letters = row_sums((data >= 65) & (data <= 90) | (data >= 97) & (data <= 122), offsets)
    return np.column_stack([
        np.log1p(words),
        among(ends - starts),
        among(ends - starts > 12),
        share(symbols),
        share(data == 33),
        row_sums((data >= 65) & (data <= 90), offsets) / np.maximum(letters, 1),
        share((data >= 48) & (data <= 57)),
        share(data == 124),
        among(echoed),
        1 - among(_repeats(keys, rows)) * (words > 0),
        np.bincount(line_rows, _repeats(lines, line_rows), count) / np.maximum(np.bincount(line_rows, minlength=count), 1),
        among(symbols[ends - 1] > 0) if len(ends) else np.zeros(count),
    ])


def with_statistics(docs: DataFrame, text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """``STATISTICS`` of every whole text beside the columns named in ``keep``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            parts = [text_statistics(data, offsets, hasher) for _, _, data, offsets in text_blocks(batch.column(0))]
            table = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))
            packed = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], packed], names=[*batch.schema.names[1:], "text_statistics"])

    return map_texts(docs, text, keep, measure, "text_statistics array<double>")


Test = tuple[int, bool, float]


@dataclass
class RuleModel:
    """Weighted rules; a rule is a tuple of (statistic, above?, threshold) tests."""

    rules: list[tuple[tuple[Test, ...], float]]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Probability of good quality as a column expression."""
        logit = F.lit(float(self.intercept))
        for tests, weight in self.rules:
            holds = F.lit(True)
            for place, above, cut in tests:
                value = F.get(statistics, F.lit(place))
                holds = holds & (value > float(cut) if above else value <= float(cut))
            logit = logit + F.when(holds, float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def _grow(values: np.ndarray, cuts: list[np.ndarray], target: np.ndarray, depth: int, path: tuple, rules: set, some: np.ndarray) -> None:
    """Split where the squared error falls most; every node below the root is a rule."""
    if path:
        rules.add(tuple(sorted(path)))
    if depth == 0 or len(target) < 20:
        return
    best, total, size = (1e-9, 0, 0.0), target.sum(), len(target)
    for place in some:
        for cut in cuts[place]:
            above = values[:, place] > cut
            n = int(above.sum())
            if min(n, size - n) < 5:
                continue
            part = target[above].sum()
            gain = part**2 / n + (total - part) ** 2 / (size - n) - total**2 / size
            if gain > best[0]:
                best = (gain, place, cut)
    if best[0] <= 1e-9:
        return
    above = values[:, best[1]] > best[2]
    for side in (True, False):
        held = above if side else ~above
        _grow(values[held], cuts, target[held], depth - 1, (*path, (int(best[1]), side, float(best[2]))), rules, some)


def _holds(values: np.ndarray, rule: tuple[Test, ...]) -> np.ndarray:
    return np.logical_and.reduce([(values[:, p] > c) == above for p, above, c in rule])


def _lasso(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """L1-penalised logistic regression by accelerated proximal gradient steps."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = weight / weight.sum()
    rate = 4 / max(np.linalg.norm((x * weight[:, None]).T @ x, 2), 1e-9)
    now = ahead = np.zeros(x.shape[1])
    pace = 1.0
    for _ in range(steps):
        slope = x.T @ (weight * (1 / (1 + np.exp(-x @ ahead)) - y))
        new = ahead - rate * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, now, pace = new + (pace - 1) / faster * (new - now), new, faster
    return now[:-1], float(now[-1])


def fit_rule_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "quality",
    key: str = "doc_id",
    bound: int = 4000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 5e-4,
    seed: int = 11,
) -> RuleModel:
    """Fit on at most about ``bound`` rows of each label (0 or 1), weighted back
    to the labels' true shares. Without both labels the score is constant."""
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("body"), F.col(label).cast("int").alias("label"))
    rows = rows.where(F.col("label").isin(0, 1))
    shares = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if len(shares) < 2:
        return RuleModel([], 4.0 if 1 in shares else -4.0 if 0 in shares else 0.0)
    sample = with_statistics(bounded_sample(rows, "label", bound), "body", {"label": F.col("label")}).toPandas()
    values, y = np.array(sample.text_statistics.to_list()), sample.label.to_numpy(float)
    order = np.lexsort((*values.T, y))
    values, y = values[order], y[order]
    held = np.bincount(y.astype(int), minlength=2)
    weight = np.where(y > 0, shares[1] / max(held[1], 1), shares[0] / max(held[0], 1))
    cuts = [np.unique(np.quantile(v, np.linspace(0.02, 0.98, 25))) for v in values.T]
    chance, rules, guess = np.random.default_rng(seed), set(), np.full(len(y), np.average(y, weights=weight))
    for _ in range(trees):
        picked = chance.choice(len(y), min(len(y), 2000), replace=False)
        grown: set = set()
        some = chance.choice(len(STATISTICS), 6, replace=False)
        _grow(values[picked], cuts, (y - guess)[picked], depth, (), grown, some)
        for rule in sorted(grown):
            if len(rule) == 1 or rule not in rules:
                found = _holds(values, rule)
                if found.any():
                    guess[found] += 0.1 * (y - guess)[found].mean()
        rules |= grown
    listed = sorted(rules)
    table = np.column_stack([_holds(values, r) for r in listed]).astype(float) if listed else np.zeros((len(y), 0))
    weights, intercept = _lasso(table, y, weight, penalty)
    return RuleModel([(r, float(w)) for r, w in zip(listed, weights) if abs(w) > 1e-6], intercept)


def classify_quality(docs: DataFrame, model: RuleModel, text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """``keep`` columns and ``score``, the probability of good quality.

    NULL and empty texts have all statistics 0 and are scored like any other.
    """
    rows = with_statistics(docs, text, keep)
    return rows.withColumn("score", model.score(F.col("text_statistics"))).drop("text_statistics")
