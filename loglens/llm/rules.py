"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees are boosted on statistics of labelled texts. Every path from a root to a node is
a rule, a conjunction of thresholds. A logistic regression with an L1 penalty gives each rule a
weight, most of them zero, and what remains is compiled into one Spark column expression. The
ensemble can be read: ``Ensemble.rules`` lists conditions with their weights.

Null texts count as empty; an empty text's statistics are all 0, and it is scored like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.llm.batches import slices

STATISTICS = ("words", "word_length", "upper", "digits", "symbols", "exclamations", "stops",
              "beyond_ascii", "distinct_words", "distinct_lines", "line_length")
TREES, DEPTH, SHRINKAGE, CUTS = 40, 3, 0.3, 24
PENALTY, ROUNDS = 0.002, 400


def _kind(byte: int) -> int:
    """0 space, 1 lower case, 2 upper case, 3 digit, 4 exclamation mark, 5 stop, 6 symbol, 7 beyond ASCII."""
    c = chr(byte)
    return (7 if byte > 127 else 0 if c.isspace() or byte < 32 else 1 if c.islower() else 2 if c.isupper()
            else 3 if c.isdigit() else 4 if c == "!" else 5 if c in ".,;:?'\"()-" else 6)


KIND = np.array([_kind(b) for b in range(256)], np.uint8)


def text_statistics(text: str) -> tuple[float, ...]:
    """The statistics of one text, in the order of ``STATISTICS``."""
    data = text.encode()
    words, lines = data.split(), data.splitlines()
    if not words:
        return (0.0,) * len(STATISTICS)
    kinds = np.bincount(KIND[np.frombuffer(data, np.uint8)], minlength=8)
    seen = len(data) - int(kinds[0])
    return (len(words), seen / len(words), kinds[2] / seen, kinds[3] / seen, kinds[6] / seen,
            kinds[4] / len(words), kinds[5] / len(words), kinds[7] / seen,
            len(set(words)) / len(words), len(set(lines)) / len(lines), len(words) / len(lines))


def statistics(text: Column) -> Column:
    """The statistics of a text column, as a struct of doubles."""

    def of_batch(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(t) for part in slices(texts) for t in part.to_pylist()]
        table = np.array(rows, np.float64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=list(STATISTICS))

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    fields = ",".join(f"{name}:double" for name in STATISTICS)
    return F.arrow_udf(of_batch, f"struct<{fields}>")(F.coalesce(text, F.lit("")))


#: A rule's conditions: (statistic, whether it must be above, threshold).
Rule = tuple[tuple[int, bool, float], ...]


def holds(rule: Rule, table: np.ndarray) -> np.ndarray:
    result = np.ones(len(table), bool)
    for column, above, threshold in rule:
        result &= (table[:, column] > threshold) == above
    return result


def grow(table: np.ndarray, wanted: np.ndarray, cuts: list[np.ndarray], path: Rule = ()) -> list[tuple[Rule, float, bool]]:
    """The nodes below ``path``: each one's rule, mean of ``wanted``, and whether it is a leaf."""
    inside = holds(path, table)
    rows, values = table[inside], wanted[inside]
    mean = float(values.mean()) if len(values) else 0.0
    best, gain = None, 1e-6 * len(wanted)
    if len(path) < DEPTH and len(values) >= 20:
        for column, thresholds in enumerate(cuts):
            above = rows[:, column, None] > thresholds
            count = above.sum(axis=0)
            total = values @ above
            fits = (count >= 8) & (len(values) - count >= 8)
            rest = np.maximum(len(values) - count, 1)
            gains = np.where(fits, total ** 2 / np.maximum(count, 1) + (values.sum() - total) ** 2 / rest
                             - values.sum() ** 2 / len(values), 0)
            if len(gains) and gains.max() > gain:
                gain, best = gains.max(), (column, float(thresholds[gains.argmax()]))
    if best is None:
        return [(path, mean, True)]
    column, threshold = best
    return [(path, mean, False),
            *grow(table, wanted, cuts, (*path, (column, True, threshold))),
            *grow(table, wanted, cuts, (*path, (column, False, threshold)))]


def candidate_rules(table: np.ndarray, label: np.ndarray, seed: int) -> list[Rule]:
    """The paths of trees boosted on random halves of the rows."""
    pick = np.random.default_rng(seed)
    cuts = [np.unique(np.quantile(c, np.linspace(0.02, 0.98, CUTS))) for c in table.T]
    margin, rules = np.zeros(len(table)), {}
    for _ in range(TREES):
        half = pick.random(len(table)) < 0.5
        missing = label - 1 / (1 + np.exp(-margin))
        for rule, mean, leaf in grow(table[half], missing[half], cuts) if half.any() else []:
            if leaf:
                margin += SHRINKAGE * 4 * mean * holds(rule, table)
            if rule:
                rules[tuple(sorted(rule))] = None
    return list(rules)


@dataclass
class Ensemble:
    """Weighted rules; a text's score is the logistic function of the base plus the weights that hold."""

    base: float
    rules: list[tuple[Rule, float]]

    def score(self, statistics: Column) -> Column:
        """The score as an expression over a column of statistics."""
        total = F.lit(self.base)
        for rule, weight in self.rules:
            condition = F.lit(True)
            for column, above, threshold in rule:
                value = statistics[STATISTICS[column]]
                condition &= (value > threshold) if above else (value <= threshold)
            total = total + F.when(condition, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit(table: np.ndarray, label: np.ndarray, seed: int = 0) -> Ensemble:
    """An ensemble for labels 0 and 1 of rows of statistics. Without labels every score is 0.5."""
    if not len(label):
        return Ensemble(0.0, [])
    label = label.astype(np.float64)
    share = (label.sum() + 1) / (len(label) + 2)
    base = float(np.log(share / (1 - share)))
    rules = candidate_rules(table, label, seed)
    if not rules:
        return Ensemble(base, [])
    matrix = np.stack([holds(r, table) for r in rules], axis=1).astype(np.float64)
    spread = np.maximum(matrix.std(axis=0), 0.05)
    centre = matrix.mean(axis=0)
    scaled = (matrix - centre) / spread
    # Accelerated proximal gradient steps, no longer than the curvature allows.
    probe = np.ones(len(rules))
    for _ in range(20):
        probe = scaled.T @ (scaled @ probe)
        probe /= np.linalg.norm(probe)
    step = 4 * len(label) / max(np.linalg.norm(scaled @ probe) ** 2, 1e-9)
    weights = ahead = np.zeros(len(rules))
    for i in range(ROUNDS):
        wrong = 1 / (1 + np.exp(-(scaled @ ahead + base))) - label
        base -= wrong.mean() * 2
        moved = ahead - step * (scaled.T @ wrong) / len(label)
        after = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        ahead = after + i / (i + 3) * (after - weights)
        weights = after
    weights = weights / spread
    return Ensemble(float(base - weights @ centre),
                    [(rule, float(w)) for rule, w in zip(rules, weights) if w])
