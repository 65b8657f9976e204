"""Quality rules as weak supervision, in DataFrame functions only.

Each rule looks at one statistic of a text and votes for good text, against it,
or abstains. Expectation-maximisation over the counts of vote patterns estimates
how reliable each rule's votes are, without labels. A document is then kept by
its posterior probability of being good, not by passing every rule.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = "\\t-\\r "


@dataclass(frozen=True)
class Rule:
    """Votes +1 where ``value`` is at most ``good``, -1 where it is above ``bad``, else 0."""

    name: str
    value: str
    good: float
    bad: float


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.05, 0.3),
    Rule("symbol_share", "n_symbols / greatest(word_chars, 1)", 0.02, 0.05),
    Rule("exclamations", "n_exclamations / n_words", 0.05, 0.3),
    Rule("capitals", "n_capital_runs / n_words", 0.05, 0.3),
    Rule("repeated_words", "n_repeat_words / n_words", 0.1, 0.25),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.35, 0.6),
    Rule("word_length", "abs(word_chars / n_words - 6)", 3.0, 6.0),
)


def rule_statistics(docs: DataFrame, text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """``keep`` columns and the counts the rules use, over every whole text.

    * ``n_words``: runs of characters other than space and ``\\t`` to ``\\r``
    * ``word_chars``: code points in words
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word, equal to an earlier line
    * ``n_repeat_words``: words in 8-word windows found at least twice in the text
    * ``n_lines``, ``n_exclamations``, ``n_capital_runs``: lines with a word, ``!``,
      runs of three or more A-Z

    NULL and blank texts have zeros. Arrays are compared by 64-bit hashes; the
    costlier search for repeated windows runs only where hashes repeat.
    """
    keep = keep or {c: F.col(f"`{c}`") for c in docs.columns if c != text}
    kept = [f"keep_{i}" for i in range(len(keep))]
    rows = docs.select(*(c.alias(k) for k, c in zip(kept, keep.values())), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body"))
    rows = rows.select(
        *kept,
        "body",
        F.expr(f"filter(split(body, '[{WHITE}]+'), w -> w != '')").alias("words"),
        F.expr(f"transform(filter(split(body, '\\n'), x -> x rlike '[^{WHITE}]'), x -> xxhash64(x))").alias("lines"),
    )
    rows = rows.select(
        *kept,
        F.expr("cast(size(words) as bigint)").alias("n_words"),
        F.expr("cast(length(array_join(words, '')) as bigint)").alias("word_chars"),
        F.expr("cast(length(body) - length(regexp_replace(body, '[#*$%&|<>]+', '')) as bigint)").alias("n_symbols"),
        F.expr("cast(length(body) - length(replace(body, '!', '')) as bigint)").alias("n_exclamations"),
        F.expr("cast(regexp_count(body, '[A-Z]{3,}') as bigint)").alias("n_capital_runs"),
        F.expr("cast(size(lines) as bigint)").alias("n_lines"),
        F.expr("cast(size(lines) - size(array_distinct(lines)) as bigint)").alias("n_dup_lines"),
        F.expr("transform(words, w -> xxhash64(w))").alias("hashes"),
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_exclamations", "n_capital_runs", "n_lines", "n_dup_lines"]
    rows = rows.select(
        *kept,
        *counts,
        F.expr("if(n_words < 9, cast(array() as array<bigint>), transform(sequence(1, cast(n_words as int) - 7), i -> xxhash64(slice(hashes, i, 8))))").alias("windows"),
    )
    rows = rows.select(
        *kept,
        *counts,
        F.expr("if(size(array_distinct(windows)) = size(windows), null, sort_array(transform(windows, (h, i) -> struct(h, i))))").alias("sorted"),
    )
    rows = rows.select(
        *kept,
        *counts,
        F.expr(
            "sort_array(transform(filter(sorted, (x, i) -> x.h <=> get(sorted, i - 1).h or x.h <=> get(sorted, i + 1).h), x -> x.i))"
        ).alias("places"),
    )
    repeated = "coalesce(aggregate(transform(places, (p, i) -> least(8, coalesce(get(places, i + 1) - p, 8))), 0L, (a, x) -> a + x), 0L)"
    return rows.select(*(F.col(k).alias(n) for k, n in zip(kept, keep)), *counts, F.expr(repeated).alias("n_repeat_words"))


def _vote(rule: Rule) -> Column:
    value = F.when(F.col("n_words") > 0, F.expr(rule.value.replace("/ n_lines", "/ greatest(n_lines, 1)").replace("/ n_words", "/ greatest(n_words, 1)")))
    return F.when(value <= rule.good, 1).when(value > rule.bad, -1).otherwise(0)


@dataclass
class VoteModel:
    """Prior log-odds of good text and, per rule, the log-odds of each vote."""

    prior: float
    weights: list[dict[int, float]]

    def posterior(self) -> Column:
        """Probability of good text given the rules' votes, as a column expression."""
        logit = F.lit(self.prior)
        for rule, weight in zip(RULES, self.weights):
            vote = _vote(rule)
            logit = logit + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
        return 1 / (1 + F.exp(-logit))


def fit_votes(statistics: DataFrame, rounds: int = 50, smoothing: float = 1.0) -> VoteModel:
    """Estimate vote reliabilities by expectation-maximisation.

    Only the counts of distinct vote patterns reach the session: at most
    3 to the number of rules. The first guess is the majority of votes.
    """
    votes = [_vote(rule).alias(rule.name) for rule in RULES]
    patterns = statistics.select(*votes).groupBy(*(r.name for r in RULES)).count().collect()
    cases = [(tuple(row)[:-1], row["count"]) for row in sorted(patterns)]
    good = [0.9 if sum(votes) > 0 and min(votes) >= 0 else 0.1 if min(votes) < 0 else 0.5 for votes, _ in cases]
    prior, weights = 0.0, [{1: 0.0, 0: 0.0, -1: 0.0} for _ in RULES]
    for _ in range(rounds if cases else 0):
        total = [sum(n * (p if side else 1 - p) for (_, n), p in zip(cases, good)) for side in (0, 1)]
        prior = math.log((total[1] + smoothing) / (total[0] + smoothing))
        for place, weight in enumerate(weights):
            for vote in (1, 0, -1):
                share = [
                    (sum(n * (p if side else 1 - p) for (v, n), p in zip(cases, good) if v[place] == vote) + smoothing) / (total[side] + 3 * smoothing)
                    for side in (0, 1)
                ]
                weight[vote] = math.log(share[1] / share[0])
        good = [1 / (1 + math.exp(-max(-60, min(60, prior + sum(w[x] for w, x in zip(weights, v)))))) for v, _ in cases]
    return VoteModel(prior, weights)


def judge(statistics: DataFrame, model: VoteModel, least: float = 0.5) -> DataFrame:
    """Add ``base_failed``, the ``posterior`` and ``kept``.

    Texts under 20 words, or with over 30 % of their words in repeated windows,
    fail outright.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = statistics.withColumns({"base_failed": failed, "posterior": model.posterior()})
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= least))
