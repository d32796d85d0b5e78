"""Quality rules learned as a decision list.

Sequential covering: a rule is a conjunction of thresholds on text statistics
that picks out low-quality documents. Each rule is grown on two thirds of the
labelled rows that no earlier rule covers, one threshold at a time by
information gain, then pruned on the other third. A rule is accepted while it
is precise enough on the rows it was not grown on. The list is applied as one
ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.labels import labelled_sample
from loanlens.llm.text_statistics import RATIOS, ratio, text_statistics

SAMPLE_ROWS = 20_000
MIN_PRECISION = 0.9
MIN_BAD = 5
MAX_RULES = 32
MAX_CONDITIONS = 4


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature < threshold`` where ``below``."""

    feature: str
    threshold: float
    below: bool = False

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.feature] < self.threshold) ^ (not self.below)

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value < self.threshold if self.below else value >= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'<' if self.below else '>='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(values) for condition in rule])


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the highest FOIL gain over the given rows."""
    best, chosen = 1e-9, None
    before = np.log2(max(bad.mean(), 1e-12))
    for feature, column in values.items():
        order = np.argsort(column, kind="stable")
        ordered, hits = column[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(np.diff(ordered) > 0)
        if not len(cuts):
            continue
        low_bad, low_all = hits[cuts], cuts + 1
        for below, p, n in ((True, low_bad, low_all),
                            (False, hits[-1] - low_bad, len(column) - low_all)):
            gain = p * (np.log2(np.maximum(p, 1e-12) / n) - before)
            at = int(np.argmax(gain))
            if gain[at] > best:
                best = float(gain[at])
                threshold = (ordered[cuts[at]] + ordered[cuts[at] + 1]) / 2
                chosen = Condition(feature, float(threshold), below)
    return best, chosen


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and bad.any() and not bad.all():
        _, condition = _best_condition(values, bad)
        if condition is None:
            break
        inside = condition.holds(values)
        values, bad = {k: v[inside] for k, v in values.items()}, bad[inside]
        rule += (condition,)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float]:
    """The start of the rule that is worth most on rows it wasn't grown on, and its precision there."""
    def worth(length: int) -> float:
        inside = covers(rule[:length], values)
        return (2 * bad[inside].sum() - inside.sum()) / (inside.sum() + 2)

    kept = rule[:max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))]
    inside = covers(kept, values)
    return kept, bad[inside].sum() / max(inside.sum(), 1)


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = MIN_PRECISION,
                max_rules: int = MAX_RULES, seed: int = 0) -> list[Rule]:
    """Ordered rules that pick out the rows marked ``bad``; empty without bad rows."""
    rules: list[Rule] = []
    part = np.random.default_rng(seed).integers(0, 3, len(bad))
    refused = 0
    while len(rules) < max_rules and refused < 3 and bad.sum() >= MIN_BAD:
        held = part == refused
        rule = _grow({k: v[~held] for k, v in values.items()}, bad[~held])
        if not rule:
            break
        rule, precision = _prune(rule, {k: v[held] for k, v in values.items()}, bad[held])
        inside = covers(rule, values)
        if precision < min_precision or (bad[inside].sum() + 1) / (inside.sum() + 2) < min_precision:
            refused += 1  # grow again with another third held back
            continue
        rules.append(rule)
        values, bad, part = {k: v[~inside] for k, v in values.items()}, bad[~inside], part[~inside]
    return rules


def first_rule(rules: list[Rule], features: dict[str, Column]) -> Column:
    """The number (from 1) of the first rule that fits a row, NULL if none does."""
    chosen = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        fits = F.lit(True)
        for condition in rules[number - 1]:
            fits = fits & condition.column(features)
        chosen = F.when(fits, F.lit(number)).otherwise(chosen)
    return chosen


def rule_features(statistics: Column) -> dict[str, Column]:
    return {**{name: ratio(name, statistics) for name in RATIOS},
            "n_words": statistics["n_words"].cast("double")}


def fit_quality_rules(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                      min_precision: float = MIN_PRECISION) -> list[Rule]:
    """Learn the list from labelled documents (``labels.quality``: 0 is low).

    About ``sample_rows`` labelled documents at most are used, drawn evenly.
    Without labels of both kinds the list is empty and nothing is rejected.
    """
    texts = documents.select("doc_id", "text")
    sample = labelled_sample(texts, labels, "doc_id", "quality", sample_rows)
    sample = sample.select("_label", text_statistics("text").alias("_statistics"))
    features = rule_features(F.col("_statistics"))
    rows = sample.select("_label", *(column.alias(name) for name, column in features.items()))
    rows = rows.toPandas().sort_values(["_label", *features], ignore_index=True)
    return learn_rules({name: rows[name].to_numpy() for name in features},
                       rows["_label"].to_numpy() == 0, min_precision)


def judge_documents(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every document with ``_statistics`` and ``_rule``, the first rule that rejects it.

    ``_rule`` is NULL for documents to keep. NULL and empty texts have zero
    statistics and are judged by them. All input columns and repeated rows
    are kept; columns of these two names are replaced.
    """
    described = documents.withColumn("_statistics", text_statistics("text"))
    return described.withColumn("_rule", first_rule(rules, rule_features(F.col("_statistics"))))
