"""A quality classifier: regularised quadratic discriminant analysis (Friedman, JASA 1989) over text statistics.

Good and bad documents are each modelled as a Gaussian over the `text_statistics` features. A document's score is the
posterior probability of "good", computed from the difference of its two Mahalanobis log-densities. Training needs only
per-class sums and sums of products, aggregated over all labelled rows without sampling. The model is a few kilobytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from stridebook.llm.documents import text_bytes
from stridebook.llm.staging import stage
from stridebook.llm.text_statistics import STATISTICS, text_statistics
from stridebook.operators.lookup import fits_broadcast

# Added to every variance so that the density is defined even for a constant feature.
_VARIANCE_FLOOR = 1e-6


@dataclass(frozen=True)
class Shrinkage:
    """Shrinkage coefficients for the per-class covariance matrices, each from 0 to 1.

    Attributes:
        to_pooled: shrinkage towards the pooled covariance; at 1 the decision boundary is linear.
        to_diagonal: subsequent shrinkage towards each feature's variance over both classes. This widens the narrow
            distribution of good texts, so that a text is not rejected merely for being unusual.
    """

    to_pooled: float = 0.5
    to_diagonal: float = 0.3


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Means, covariance Cholesky factors and log priors for the bad and good classes."""

    means: np.ndarray
    factors: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray, shrinkage: Shrinkage) -> "QualityModel":
        """Fit a model from each class's sum of outer products of (1, features).

        If either class has no examples, the classes cannot be separated and every score is the smoothed fraction of
        good examples. With no examples at all, every score is 0.5.
        """
        counts = moments[:, 0, 0]
        means, covariances = map(np.array, zip(*map(_mean_and_covariance, moments)))
        if not counts.all():
            means = np.zeros_like(means)
            covariances = np.zeros_like(covariances)
        pooled_cov = np.tensordot(counts / max(counts.sum(), 1), covariances, 1)
        variances = _mean_and_covariance(moments.sum(axis=0))[1].diagonal()
        shrunk_cov = (
            1 - shrinkage.to_pooled
        ) * covariances + shrinkage.to_pooled * pooled_cov
        shrunk_cov = (1 - shrinkage.to_diagonal) * shrunk_cov + np.diag(
            shrinkage.to_diagonal * variances + _VARIANCE_FLOOR
        )
        return cls(
            means,
            np.linalg.cholesky(shrunk_cov),
            np.log((counts + 1) / (counts.sum() + 2)),
        )

    def posterior(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of `features`."""
        log_densities = []
        for mean, factor, log_prior in zip(self.means, self.factors, self.log_priors):
            squared_distances = (np.linalg.solve(factor, (features - mean).T) ** 2).sum(
                axis=0
            )
            log_densities.append(
                log_prior - np.log(factor.diagonal()).sum() - squared_distances / 2
            )
        log_bad, log_good = log_densities
        return np.exp(-np.logaddexp(0, log_bad - log_good))

    def score(self, features: Column) -> Column:
        """Apply `posterior` to a feature column produced by `text_statistics`."""

        @arrow_udf("double")
        def score_batch(rows: pa.Array) -> pa.Array:
            return pa.array(self.posterior(_to_feature_matrix(rows)))

        return score_batch(features)


def score_documents(
    docs: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> DataFrame:
    """Fit on `labels` as `train` does, and return `doc_id` and `score` (0 to 1, higher is better) for every row.

    Each text is read once, in full. Null texts are scored as empty strings. Ids may be null or duplicated, and only
    the text is used for scoring. Empty input produces empty output.
    """
    features = stage(_extract_features(docs))
    model = _fit(features, _get_valid_labels(labels), shrinkage)
    return features.select("doc_id", model.score(col("statistics")).alias("score"))


def train(
    docs: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> QualityModel:
    """Fit a model on all rows of `docs` whose `doc_id` has a `quality` of 0 (bad) or 1 (good) in `labels`.

    Null and other labels are ignored. Duplicate labels count once, and a document with both counts in both classes.
    """
    valid_labels = _get_valid_labels(labels)
    if fits_broadcast(valid_labels):
        # Broadcast small label sets to filter docs. For large ones, featurising every text is cheaper than a shuffle.
        docs = docs.select("doc_id", "text").join(
            broadcast(valid_labels), "doc_id", "left_semi"
        )
    return _fit(stage(_extract_features(docs)), valid_labels, shrinkage)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text scores at least `min_score`, preserving all columns and duplicates. Does not shuffle."""
    return docs.filter(model.score(text_statistics(text_bytes())) >= min_score)


def _extract_features(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_statistics(text_bytes()).alias("statistics"))


def _get_valid_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .distinct()
    )


def _fit(features: DataFrame, labels: DataFrame, shrinkage: Shrinkage) -> QualityModel:
    partial_sums = features.join(labels, "doc_id").mapInArrow(
        _compute_moments, "cell long, value double"
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for flat_index, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[flat_index] = value
    return QualityModel.from_moments(moments, shrinkage)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        design_matrix = np.insert(
            _to_feature_matrix(batch["statistics"]), 0, 1.0, axis=1
        )
        class_matrices = [
            design_matrix[batch["quality"].to_numpy() == quality] for quality in (0, 1)
        ]
        sums = np.ravel([matrix.T @ matrix for matrix in class_matrices])
        yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _to_feature_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, len(STATISTICS))
