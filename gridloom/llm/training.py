"""Size-limited samples of labelled documents for training models on the driver."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.columns import quoted_col, sanitized_text_col
from gridloom.workspace import checkpoint


class Sample(NamedTuple):
    """Model inputs with 0/1 labels and sample weights that restore the original class distribution."""

    inputs: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def prior(self) -> float:
        """Return the smoothed log odds of the positive class."""
        return float(
            np.log(
                (self.weights @ self.labels + 0.25)
                / (self.weights @ (1 - self.labels) + 0.25)
            )
        )

    def loss(self, log_odds: np.ndarray) -> float:
        """Return the weighted log loss of the predictions."""
        return float(self.weights @ np.logaddexp(0, log_odds * (1 - 2 * self.labels)))

    def derivatives(self, log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of the loss with respect to each logit."""
        probs = sigmoid(log_odds)
        return self.weights * (probs - self.labels), self.weights * probs * (1 - probs)


class LabelledTexts:
    """A stratified sample of at most ``max_rows`` labelled texts, up to half per class, selected by id hash.

    Null ids, labels other than 0 and 1, and labels with no matching document are ignored. Duplicate
    ids are deduplicated by keeping the maximum label and the lexicographically smallest text.
    ``rows`` has the columns ``draw`` (the id hash scaled to [0, 1]), ``label`` and ``text``.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        id_col: str,
        text_col: str,
        max_rows: int,
    ) -> None:
        valid_labels_df = (
            labels.select(
                quoted_col(id_col).alias("id"),
                quoted_col(label_col).cast("int").alias("label"),
            )
            .filter("id IS NOT NULL AND label IN (0, 1)")
            .groupBy("id")
            .agg(
                F.max("label").alias("label"),
                (F.xxhash64("id") / 2.0**64 + 0.5).alias("draw"),
            )
        )
        self.totals = np.array(
            valid_labels_df.selectExpr(
                "count_if(label = 0)", "count_if(label = 1)"
            ).first()
        )
        negative_df, positive_df = (
            _sample_label(
                valid_labels_df, label, int(self.totals[label]), max_rows // 2
            )
            for label in (0, 1)
        )
        self.rows = checkpoint(
            docs.select(
                quoted_col(id_col).alias("id"),
                sanitized_text_col(text_col).alias("text"),
            )
            .join(F.broadcast(negative_df.union(positive_df)), "id")
            .groupBy("draw", "label")
            .agg(F.min("text").alias("text"))
        )

    def collect(self, inputs: Column, max_bytes: int | None = None) -> Sample:
        """Collect ``inputs`` in ``draw`` order, limited to as many whole texts as fit in ``max_bytes`` if it is set."""
        sample_df = self.rows
        if max_bytes is not None:
            sample_df = sample_df.filter(F.octet_length("text") <= max_bytes)
            draws, sizes = (
                sample_df.select("draw", F.octet_length("text"))
                .toArrow()
                .sort_by("draw")
                .columns
            )
            sample_df = sample_df.filter(
                F.col("draw")
                <= float(draws.to_numpy()[np.cumsum(sizes) <= max_bytes].max(initial=0))
            )
        table = (
            sample_df.select("draw", "label", inputs.alias("input"))
            .toArrow()
            .sort_by("draw")
        )
        labels = table["label"].to_numpy()
        sample_counts = np.bincount(labels, minlength=2)
        weights = (
            self.totals[labels]
            / sample_counts[labels]
            * len(labels)
            / max(self.totals[sample_counts > 0].sum(), 1)
        )
        return Sample(table["input"].combine_chunks(), labels, weights)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function (two-class softmax) without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample_label(
    labels: DataFrame, label: int, class_count: int, limit: int
) -> DataFrame:
    """Return a label's ``limit`` rows with the smallest ``draw``. A loose prefilter reduces the final task's input."""
    is_candidate = F.col("draw") <= (2 * limit + 100) / max(class_count, 1)
    return (
        labels.filter((F.col("label") == label) & is_candidate)
        .orderBy("draw")
        .limit(limit)
    )
