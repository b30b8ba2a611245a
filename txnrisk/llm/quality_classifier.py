"""Score document quality with an additive model that uses only text statistics as features.

The model is interpretable: each lookup table gives the log-odds contribution of one feature or feature pair.
"""

import numpy as np
from pyspark.sql import DataFrame

from txnrisk.llm.additive_model import AdditiveModel, BoostingParams, fit_additive_model
from txnrisk.llm.documents import map_text_batches, map_texts
from txnrisk.llm.labels import MAX_TRAINING_DOCS, sample_labelled_docs
from txnrisk.llm.text_statistics import measure_text

# (numerator, denominator) pairs of text statistics, in the model's feature order.
FEATURES = (
    ("n_words", None),
    ("word_chars", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_sentence_marks", "n_words"),
    ("n_words", "n_lines"),
    ("n_dup_lines", "n_lines"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_punctuation", "word_chars"),
)


def quality_features(text: bytes) -> list[float]:
    """Compute the `FEATURES` of a UTF-8 text. All features are 0 for empty text."""
    stats = measure_text(text)._asdict()
    return [
        stats[numerator] / max(1, stats.get(denominator, 1))
        for numerator, denominator in FEATURES
    ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_docs: int = MAX_TRAINING_DOCS,
    params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model on at most `max_docs` labelled documents. Collects features and labels to the driver, not text."""
    features = map_texts(docs.sparkSession, quality_features, "array<double>")
    rows = sorted(
        sample_labelled_docs(docs, labels, label_col, max_docs)
        .select("label", features)
        .collect()
    )
    return fit_additive_model(
        _to_feature_matrix([row[1] for row in rows]),
        np.array([row[0] for row in rows]),
        params,
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the probability of label 1, in one pass without a shuffle. Empty texts are scored as usual."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts):
        return broadcast_model.value.probabilities(
            _to_feature_matrix(list(map(quality_features, texts)))
        )

    return docs.withColumn(
        "score", map_text_batches(docs.sparkSession, score_batch, "double")
    )


def _to_feature_matrix(rows: list[list[float]]) -> np.ndarray:
    return np.array(rows, float).reshape(len(rows), len(FEATURES))
