"""Document quality classifier using gradient-boosted trees over text statistics."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.batches import apply_text_udf
from gridloom.llm.boosting import BoostedTrees, fit_boosted_trees
from gridloom.llm.columns import sanitized_text_col
from gridloom.llm.text_statistics import STATISTICS, text_statistics
from gridloom.llm.training import LabelledTexts
from gridloom.operators.arrays import from_matrix, to_floats


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 30_000,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit boosted trees on at most ``max_rows`` labelled texts, collecting their features but not the texts.

    See ``LabelledTexts`` for sampling and the handling of null and duplicate rows. Ties between splits
    go to the earlier feature. With no labelled texts, the model scores every text as 0.5.
    """
    features = apply_text_udf(
        lambda texts: from_matrix(text_statistics(texts)),
        "array<double>",
        F.col("text"),
    )
    sample = LabelledTexts(docs, labels, label_col, id_col, text_col, max_rows).collect(
        features
    )
    feature_matrix = to_floats(sample.inputs.flatten()).reshape(-1, len(STATISTICS))
    return fit_boosted_trees(feature_matrix, sample, n_trees, depth, learning_rate)


def score_quality(
    docs: DataFrame,
    model: BoostedTrees,
    text_col: str = "text",
    score_col: str = "quality_score",
) -> DataFrame:
    """Add or replace ``score_col`` with the probability that the full, untruncated text is high quality.

    A null text is scored as an empty string, whose features are all 0. Rows are scored independently
    without a shuffle. Duplicate rows and other columns are preserved, and empty input stays empty.
    """
    return docs.withColumn(
        score_col,
        apply_text_udf(
            partial(_score_texts, model), "double", sanitized_text_col(text_col)
        ),
    )


def _score_texts(model: BoostedTrees, texts: pa.Array) -> pa.Array:
    return pa.array(model.predict(text_statistics(texts)))
