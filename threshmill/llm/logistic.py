"""Small logistic regression models, fitted on a bounded sample of labelled rows."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct, when

from threshmill.functions.hashing import uniform_hash
from threshmill.operators.components import ConvergenceError

# Keeps the intercept finite when the training data is empty or has only one class.
_BIAS_PENALTY = 0.01


class Scorer(Protocol):
    """Interface for models that predict log-odds from a feature matrix."""

    def margin(self, features: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class LinearModel:
    """A model whose log-odds are a linear function of the features."""

    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-odds. Unlike with matmul, identical rows get identical values."""
        return (features * self.weights).sum(axis=1) + self.bias


def probability(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the sigmoid function."""
    return np.exp(-np.logaddexp(0, -margin))


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float, max_steps: int = 100
) -> LinearModel:
    """Fit an L2-regularized logistic regression using the damped Newton method.

    Raises `ConvergenceError` if it does not converge within `max_steps` iterations.
    """
    # With sparse features most rows are duplicates, so deduplicate and weight them by count.
    rows = np.column_stack([features, np.ones(len(features)), labels])
    row_counts = Counter(map(np.ndarray.tobytes, rows))
    rows = np.frombuffer(b"".join(row_counts)).reshape(-1, rows.shape[1])
    x = rows[:, :-1].copy()
    y = rows[:, -1]
    sample_weights = np.array(list(row_counts.values()))
    penalties = np.append(np.full(features.shape[1], penalty), _BIAS_PENALTY)

    def compute_loss(weights: np.ndarray) -> float:
        margin = x @ weights
        return (
            sample_weights @ (np.logaddexp(0, margin) - y * margin)
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(x.shape[1])
    for _ in range(max_steps):
        probs = probability(x @ weights)
        gradient = sample_weights * (probs - y) @ x + penalties * weights
        weighted_x = x * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(weighted_x.T @ weighted_x + np.diag(penalties), gradient)
        if gradient @ step < 1e-4:
            return LinearModel(weights[:-1], weights[-1])
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise ConvergenceError(
        f"A logistic model was still improving after {max_steps} steps."
    )


def predict_out_of_fold(
    features: np.ndarray, folds: np.ndarray, fit: Callable[[np.ndarray], Scorer]
) -> np.ndarray:
    """Return out-of-fold log-odds for each row. `fit` receives a boolean mask of training rows."""
    margins = np.zeros(len(features))
    for fold in np.unique(folds):
        margins[folds == fold] = fit(folds != fold).margin(features[folds == fold])
    return margins


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, targets: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` rows of `df` by ``doc_id`` hash, joined with their `targets` labels.

    Only 0 and 1 are valid labels. Multiple labels for an id are resolved by majority vote, and a
    tie gives null. Rows must have a label for at least one target, and are deduplicated by id.
    """

    def majority_vote(target: str):
        positive_rate = avg(when(col(target).isin(0, 1), col(target)))
        return when(positive_rate != 0.5, F.round(positive_rate).cast("int")).alias(
            target
        )

    sampled_labels_df = (
        labels.groupBy("doc_id")
        .agg(*map(majority_vote, targets))
        .dropna(how="all", subset=list(targets))
        .join(df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(uniform_hash(col("doc_id"), "labelled"), "doc_id")
        .limit(max_rows)
    )
    labelled_df = df.join(broadcast(sampled_labels_df), "doc_id")
    return (
        labelled_df.groupBy("doc_id")
        .agg(F.min(struct("*")).alias("row"))
        .select("row.*")
    )
