"""Judge the quality of texts with a sparse ensemble of rules.

Small decision trees are grown on statistics of labelled texts. Every path from a tree's
root to a node is a rule: a conjunction of "statistic is at most / above a value". A
logistic regression with a lasso penalty keeps the few rules that matter and weighs them.
The result is one Spark column expression, so a corpus is scored without leaving the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE = 20_000  # labelled documents that the rules are fitted on, at most 1.2 times as many
TREES, DEPTH, BINS, LEAST = 40, 3, 48, 20
PENALTY = 2e-3
REJECT_BELOW = 0.3


def _count(text: Column, what: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(what), F.lit("")))


def statistics(text: Column) -> dict[str, Column]:
    """Measures of a text that do not depend on its language, each defined for empty texts too."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, " "), F.split(text, "\n")
    share = {name: _count(text, mark) / length for name, mark in (
        ("spaces", " "), ("line_ends", "\n"), ("full_stops", "."), ("commas", ","), ("exclamation_marks", "!"),
        ("question_marks", "?"), ("bars", "|"), ("slashes", "/"), ("equals_signs", "="), ("hashes", "#"),
        ("angle_brackets", "<"), ("braces", "{"), ("semicolons", ";"))}
    distinct = F.size(F.array_distinct(words))
    return share | {
        "length": F.length(text).cast("double"),
        "capitals": F.regexp_count(text, F.lit("[A-Z]+")) / length,
        "capital_runs": F.regexp_count(text, F.lit("[A-Z]{3,}")) / length,
        "digit_runs": F.regexp_count(text, F.lit("[0-9]+")) / length,
        "symbol_runs": F.regexp_count(text, F.lit("[$%&*@^~_]+")) / length,
        "distinct_words": distinct / F.size(words),
        "distinct_words_by_root": distinct / F.sqrt(F.size(words)),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


Condition = tuple[int, bool, float]  # number of the statistic, whether it must be above, the value


@dataclass
class Rules:
    """Weighted conjunctions over named statistics; ``score`` applies them to a text column."""

    names: list[str]
    intercept: float
    rules: list[tuple[float, list[Condition]]]

    def score(self, values: dict[str, Column]) -> Column:
        """The probability of good quality, from columns that hold the statistics."""
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            holds = reduce(Column.__and__, [
                values[self.names[k]] > value if above else values[self.names[k]] <= value
                for k, above, value in conditions])
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """Each rule in words, heaviest first."""
        return [f"{w:+.3f} if " + " and ".join(f"{self.names[k]} {'>' if a else '<='} {v:.5g}" for k, a, v in cs)
                for w, cs in sorted(self.rules, key=lambda r: -abs(r[0]))]


def _grow(binned: np.ndarray, edges: list[np.ndarray], residual: np.ndarray, rows: np.ndarray, columns: np.ndarray,
          path: list[Condition], found: list[list[Condition]], fitted: np.ndarray) -> None:
    """Split rows where the residual's squared error falls most; each node's path is a rule."""
    if path:
        found.append(path)
    best = (1e-9, None, None)
    if len(path) < DEPTH and len(rows) >= 2 * LEAST:
        total = residual[rows].sum()
        for k in columns:
            n = np.cumsum(np.bincount(binned[rows, k], minlength=BINS))[:-1]
            s = np.cumsum(np.bincount(binned[rows, k], residual[rows], BINS))[:-1]
            ok = (n >= LEAST) & (len(rows) - n >= LEAST)
            gain = np.where(ok, s**2 / np.maximum(n, 1) + (total - s)**2 / np.maximum(len(rows) - n, 1), 0) - total**2 / len(rows)
            if gain.max() > best[0]:
                best = (gain.max(), k, int(gain.argmax()))
    _, k, at = best
    if k is None:
        fitted[rows] = residual[rows].mean()
        return
    low = binned[rows, k] <= at
    for above, part in ((False, rows[low]), (True, rows[~low])):
        _grow(binned, edges, residual, part, columns, [*path, (int(k), above, float(edges[k][at]))], found, fitted)


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str], seed: int = 0) -> Rules:
    """Grow boosted trees, then choose and weigh their rules by lasso logistic regression."""
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        return Rules(names, float(np.log(share / (1 - share))), [])
    rng = np.random.default_rng(seed)
    edges = [np.resize(np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])), BINS) for c in x.T]
    edges = [np.r_[np.unique(e), np.full(BINS - len(np.unique(e)), np.inf)] for e in edges]
    binned = np.stack([np.searchsorted(e[:-1], c, side="left") for e, c in zip(edges, x.T)], axis=1)
    found: list[list[Condition]] = []
    margin = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for _ in range(TREES):
        residual, fitted = y - 1 / (1 + np.exp(-margin)), np.zeros(len(y))
        rows = np.flatnonzero(rng.random(len(y)) < 0.7)
        columns = rng.permutation(x.shape[1])[:max(2, x.shape[1] * 2 // 3)]
        if len(rows):
            _grow(binned, edges, residual, rows, columns, [], found, fitted)
        margin += 1.5 * fitted
    rules = [list(r) for r in dict.fromkeys(tuple(sorted(r)) for r in found)]
    holds = np.stack([np.logical_and.reduce([(x[:, k] > v) == above for k, above, v in r]) for r in rules], axis=1).astype(float)
    mean, spread = holds.mean(axis=0), np.maximum(holds.std(axis=0), 0.02)
    z = (holds - mean) / spread
    w, ahead, bias, t = np.zeros(z.shape[1]), np.zeros(z.shape[1]), np.log(y.mean() / (1 - y.mean())), 1.0
    step = 4 / np.linalg.eigvalsh(z.T @ z / len(y))[-1]
    for _ in range(600):  # accelerated proximal gradient
        error = 1 / (1 + np.exp(-(z @ ahead + bias))) - y
        new = ahead - step * (z.T @ error) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - step * PENALTY, 0)
        bias -= 2 * error.mean()
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        w, ahead = new, new + (last - 1) / t * (new - w)
    kept = np.flatnonzero(w)
    return Rules(names, float(bias - (w * mean / spread).sum()), [(float(w[k] / spread[k]), rules[k]) for k in kept])


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Rules:
    """Fit rules on a bounded sample of labelled documents.

    Documents whose crc32(doc_id as text) is divisible by 5 are left out, so that they can
    show how well the rules do. Labels other than 0 and 1 are ignored, and so are doc_ids
    with contradicting labels.
    """
    known = (labels.where("quality in (0, 1)").where(~_held_out(F.col("doc_id"))).groupBy("doc_id")
             .agg(F.min("quality").alias("label"), F.max("quality").alias("most")).where("label = most").drop("most"))
    total = known.count()
    chosen = known.where(F.pmod(F.xxhash64(F.lit("rules"), "doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1, sample / max(total, 1)))
                         ).orderBy(F.xxhash64("doc_id")).limit(sample * 6 // 5)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen.select(F.col("doc_id").cast("long").alias("doc_id"), "label")), "doc_id")
    stats = statistics(F.col("text"))
    table = rows.select("label", *(c.alias(n) for n, c in stats.items())).toPandas()
    order = np.lexsort(table.to_numpy(float).T)  # the same rules whatever order the rows arrive in
    values = table.to_numpy(float)[order]
    return fit_rules(values[:, 1:], values[:, 0], list(stats))


def score_quality(docs: DataFrame, rules: Rules, column: str = "score") -> DataFrame:
    """``docs`` with one more column, the probability that the text is of good quality.

    NULL text is judged as an empty one. A column of that name is replaced. Only the
    text decides: repeated texts get equal scores.
    """
    stats = statistics(F.col("text").cast("string"))
    kept = [c for c in docs.columns if c != column]
    # One struct per row keeps the statistics apart from columns of the same name; they are computed once.
    judged = docs.select(F.struct(*kept).alias("row"), F.explode(F.array(F.struct(
        *(c.alias(n) for n, c in stats.items())))).alias("stats"))
    return judged.select("row.*", rules.score({n: F.col(f"stats.{n}") for n in stats}).alias(column))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of a folder of tables; labels come from its labels table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rules = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, rules).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))
