"""Quality classifier: regularised quadratic discriminant analysis.

Each class (low and good quality) is a normal distribution over transformed
document statistics. Its covariance is shrunk towards the diagonal of the
pooled within-class covariance. A document's score is the posterior
probability of good quality: the logistic of the difference of the two log
densities, each a Mahalanobis distance taken with the class's Cholesky factor,
which is computed once when the model is fitted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanlens.llm.labels import labelled_sample
from loanlens.llm.text_statistics import FIELDS, RATIOS, count_texts, text_statistics

SAMPLE_ROWS = 50_000
SHRINKAGE = 0.3
RIDGE = 1e-4
# Shares are compared on a log scale; the floor keeps zero apart from small shares.
SHARE_FLOOR = 1e-3
SHARES = ("symbol_share", "upper_share", "mark_share", "full_stop_share", "distinct_share", "repeat_share")


def discriminant_inputs(counts: np.ndarray) -> np.ndarray:
    """The transformed statistics of every text, in a fixed order; ``counts`` has a column for each of ``FIELDS``."""
    values = dict(zip(FIELDS, counts.T.astype(float)))
    ratios = {name: values[above] / np.maximum(values[below], 1) for name, (above, below) in RATIOS.items()}
    return np.stack([*(np.log(ratios[name] + SHARE_FLOOR) for name in SHARES),
                     np.log1p(ratios["mean_word_length"]), np.log1p(values["n_words"])], axis=1)


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, then 1): mean, lower Cholesky factor of the covariance, log prior."""

    means: np.ndarray
    factors: np.ndarray
    log_priors: np.ndarray

    def log_densities(self, inputs: np.ndarray) -> np.ndarray:
        """Log prior plus log density of every row for both classes, up to a shared constant."""
        columns = []
        for mean, factor, log_prior in zip(self.means, self.factors, self.log_priors):
            distances = np.linalg.solve(factor, (inputs - mean).T)
            columns.append(log_prior - np.log(np.diag(factor)).sum() - 0.5 * (distances ** 2).sum(axis=0))
        return np.stack(columns, axis=1)

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row."""
        low, good = self.log_densities(inputs).T
        return 1 / (1 + np.exp(np.clip(low - good, -700, 700)))


def fit_discriminant(inputs: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit both classes; a class with fewer than two rows takes the pooled mean and covariance.

    Without any rows the model is neutral and gives every document 0.5.
    """
    width = inputs.shape[1]
    classes = [inputs[labels == label] for label in (0, 1)]
    usable = [len(rows) > 1 for rows in classes]
    pooled = np.eye(width)
    if any(usable):
        pooled = sum(np.cov(rows.T) * len(rows) for rows, use in zip(classes, usable) if use)
        pooled = pooled / sum(len(rows) for rows, use in zip(classes, usable) if use)
    target = np.diag(np.diag(pooled) + RIDGE)
    centre = inputs.mean(axis=0) if len(inputs) else np.zeros(width)
    means, factors = [], []
    for rows, use in zip(classes, usable):
        covariance = (1 - shrinkage) * (np.cov(rows.T) if use else pooled) + shrinkage * target
        means.append(rows.mean(axis=0) if use else centre)
        factors.append(np.linalg.cholesky(covariance))
    priors = np.array([len(rows) + 1.0 for rows in classes])
    return Discriminant(np.array(means), np.array(factors), np.log(priors / priors.sum()))


def fit_quality_classifier(documents: DataFrame, labels: DataFrame, eligible: Column | None = None,
                           sample_rows: int = SAMPLE_ROWS) -> Discriminant:
    """Fit on labelled documents (``labels.quality``: 1 is good), about ``sample_rows`` at most.

    ``eligible`` is a condition on ``labels`` that says which of them may be learned from.
    """
    sample = labelled_sample(documents.select("doc_id", "text"), labels, "doc_id", "quality",
                             sample_rows, eligible)
    rows = sample.select("_label", text_statistics("text").alias("_statistics")).select("_label", "_statistics.*")
    rows = rows.toPandas().sort_values(["_label", *FIELDS])
    return fit_discriminant(discriminant_inputs(rows[list(FIELDS)].to_numpy()), rows["_label"].to_numpy(float))


def score_documents(documents: DataFrame, model: Discriminant, score: str = "score") -> DataFrame:
    """Every document with its probability of good quality in the column ``score``.

    The score depends on the text alone. NULL and empty texts are scored by
    their zero statistics. Repeated rows and all input columns are kept; an
    earlier column named as the score is replaced.
    """
    # Counting and scoring in one function needs one Python worker per task, not two.
    @F.arrow_udf(DoubleType())
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(discriminant_inputs(count_texts(texts))))

    return documents.withColumn(score, probability("text"))
