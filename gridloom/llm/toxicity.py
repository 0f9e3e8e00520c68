"""A fastText-style toxicity classifier: mean-pooled subword embeddings followed by a linear softmax layer.

Each word is represented by itself and its character n-grams, so a misspelling unseen in training
still shares embeddings with the original word (Joulin et al. 2017; Bojanowski et al. 2017).

Both layers are linear, so projecting the mean embedding equals averaging the projected embeddings.
Training and scoring use the latter, which needs one scalar per subword instead of a vector.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.batches import apply_text_udf
from gridloom.llm.columns import sanitized_text_col
from gridloom.llm.subwords import BUCKET_BITS, SubwordBags
from gridloom.llm.training import LabelledTexts, Sample, sigmoid

_MOMENTUM = 0.9
# The penalty starts high enough to keep every embedding at zero and decays by this factor per epoch.
_PENALTY_DECAY = 0.85
# Pseudocount added to each subword's frequency so the rarest subwords do not get the largest updates.
_PRIOR_COUNT = 3


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sparse ``embeddings`` for the listed hash ``buckets`` (all others are zero) and a softmax over (clean, toxic).

    Clean is the reference class, so ``output`` and ``bias`` are the parameters of the toxic class.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: float

    def log_odds(self, bags: SubwordBags) -> np.ndarray:
        """Return the toxic-class logit for each bag's mean embedding."""
        projected = np.zeros(1 << BUCKET_BITS, np.float32)
        projected[self.buckets] = np.einsum("ij,j->i", self.embeddings, self.output)
        return bags.means(projected) + self.bias


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    embedding_dim: int = 4,
    epochs: int = 50,
    penalty: float = 0.001,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax on up to ``max_rows`` untruncated texts, at most ``max_bytes`` in total.

    See ``LabelledTexts`` for sampling and the handling of nulls and duplicates. ``penalty`` (0 to 1) is
    the regularization strength. It zeroes uninformative embeddings so that harmless words do not dilute
    the few toxic ones. If either class is missing, the model predicts a constant score: the smoothed
    fraction of toxic texts, or 0.5 for an empty sample.
    """
    sample = LabelledTexts(docs, labels, label_col, id_col, text_col, max_rows).collect(
        F.col("text"), max_bytes
    )
    return _Trainer(sample).run(embedding_dim, epochs, penalty)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "toxicity",
) -> DataFrame:
    """Add or overwrite ``score_col`` with the probability that the text is toxic. Texts are never truncated.

    Null texts and texts without words have a zero embedding, so their score depends only on the bias. Rows are
    scored independently, without a shuffle; duplicate rows, other columns and empty inputs pass through.
    """
    return docs.withColumn(
        score_col,
        apply_text_udf(
            partial(_score_texts, model), "double", sanitized_text_col(text_col)
        ),
    )


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    return pa.array(sigmoid(model.log_odds(SubwordBags(texts))))


class _Trainer:
    """Proximal gradient descent with momentum, minimizing log loss plus a group lasso penalty on the embeddings."""

    def __init__(self, sample: Sample) -> None:
        self.sample = sample
        self.bags = SubwordBags(sample.inputs)
        median_bag_size = np.median(self.bags.sizes) if len(sample.labels) else 1
        bucket_counts = self.bags.gradient(sample.weights * median_bag_size)
        self.buckets = np.flatnonzero(bucket_counts)
        self.scales = np.sqrt(bucket_counts[self.buckets] + _PRIOR_COUNT)
        self.rate = float(median_bag_size) ** 2

    def run(self, embedding_dim: int, epochs: int, penalty: float) -> ToxicityModel:
        output = np.random.default_rng(0).standard_normal(embedding_dim, np.float32)
        zeros = np.zeros((len(self.buckets), embedding_dim), np.float32, order="F")
        model = prev_model = ToxicityModel(
            self.buckets, zeros, output / np.linalg.norm(output), self.sample.prior()
        )
        if 0 < self.sample.labels.sum() < len(self.sample.labels) and len(self.buckets):
            max_penalty = float(
                np.abs(self._slopes(model.log_odds(self.bags)) / self.scales).max()
            )
            for epoch in range(1, epochs + 1):
                momentum_step = _MOMENTUM * (model.embeddings - prev_model.embeddings)
                lookahead = replace(model, embeddings=model.embeddings + momentum_step)
                prev_model = model
                model = self._step(
                    lookahead, max_penalty * max(penalty, _PENALTY_DECAY**epoch)
                )
        is_nonzero = model.embeddings.any(axis=1)
        return replace(
            model,
            buckets=model.buckets[is_nonzero],
            embeddings=model.embeddings[is_nonzero],
        )

    def _step(self, model: ToxicityModel, penalty: float) -> ToxicityModel:
        """Update the bias with Newton steps, then update both layers using a backtracking line search."""
        log_odds = model.log_odds(self.bags)
        for _ in range(3):
            grads, hessians = self.sample.derivatives(log_odds)
            bias_step = float(np.clip(grads.sum() / (hessians.sum() + 1e-9), -1, 1))
            model = replace(model, bias=model.bias - bias_step)
            log_odds = log_odds - bias_step

        bucket_grads = self._slopes(log_odds)
        loss = self.sample.loss(log_odds)
        embedding_grad = np.outer(model.output, bucket_grads).T
        output_grad = np.einsum("i,ij->j", bucket_grads, model.embeddings)
        embedding_precond = self.scales[:, None] ** 2
        output_precond = 1 + (embedding_precond * model.embeddings**2).sum()
        self.rate *= 1.25
        while True:
            unthresholded = (
                model.embeddings - self.rate * embedding_grad / embedding_precond
            )
            embeddings = _soft_threshold_rows(
                unthresholded, self.rate * penalty / self.scales
            )
            output = model.output - self.rate * output_grad / output_precond
            candidate = replace(model, embeddings=embeddings, output=output)
            embedding_delta = embeddings - model.embeddings
            output_delta = output - model.output
            sq_distance = (
                embedding_precond * embedding_delta**2
            ).sum() + output_precond * output_delta @ output_delta
            loss_bound = (
                loss
                + (embedding_grad * embedding_delta).sum()
                + output_grad @ output_delta
                + sq_distance / (2 * self.rate)
            )
            if (
                self.sample.loss(candidate.log_odds(self.bags))
                <= loss_bound + 1e-6 * loss
            ):
                return candidate
            self.rate /= 2

    def _slopes(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the gradient of the loss with respect to each bucket's projected embedding."""
        return self.bags.gradient(self.sample.derivatives(log_odds)[0])[self.buckets]


def _soft_threshold_rows(rows: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Shrink each row's L2 norm by its threshold, clamping at zero."""
    norms = np.sqrt((rows**2).sum(axis=1))
    return (
        rows * (np.maximum(norms - thresholds, 0) / np.maximum(norms, 1e-30))[:, None]
    )
