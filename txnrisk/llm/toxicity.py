"""Score documents for toxicity using exact and fuzzy matches against a lexicon of abusive terms.

The lexicon is learned from labelled documents, so no language-specific word list is needed. A small logistic model
then scores each document from its exact matches, fuzzy matches, quotations and length.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    log,
    when,
)

from txnrisk.llm.additive_model import sigmoid
from txnrisk.llm.documents import map_texts
from txnrisk.llm.labels import (
    MAX_TRAINING_DOCS,
    sample_labelled_docs,
    deduplicate_sample,
)
from txnrisk.llm.toxic_terms import HIT_TYPE, Hit, Lexicon, lower_case, split_words
from txnrisk.runtime import materialize

THRESHOLD = 0.5

# Model size limits: candidate terms, and allowlisted harmless words that would otherwise fuzzy-match a term.
MAX_TERMS, MAX_HARMLESS = 50_000, 200_000

# Minimum term weight, on a scale from 0 (the base toxicity rate) to 1 (always toxic).
_MIN_WEIGHT = 0.5
_MIN_TOXIC_DOCS = 3
_MAX_TERM_LENGTH = 40

# Minimum stem length, and maximum length of the suffix stripped from a word to form a stem.
_MIN_STEM, _MAX_ENDING = 4, 3

# Each toxic document votes for at most this many of its words.
_VOTES_PER_DOC = 5

# A fuzzy match's weight is multiplied by this factor for each edit after the first.
_EXTRA_EDIT_DECAY = 0.75

# Default (and prior) coefficients: intercept, exact matches, fuzzy matches, quotations and document length.
DEFAULT_COEFFICIENTS = (-3.0, 5.0, 4.5, 0.0, 0.0)

_ASSESSMENT_TYPE = f"struct<score: double, hits: array<{HIT_TYPE}>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A learned or hand-written lexicon, and the coefficients that convert its hits to a probability."""

    lexicon: Lexicon
    coefficients: Sequence[float] = DEFAULT_COEFFICIENTS

    def assess(self, text: bytes) -> tuple[float, list[Hit]]:
        """Return the probability that a text is toxic, along with its lexicon hits."""
        features, hits = _extract_features(self.lexicon, text)
        return float(sigmoid(np.dot(features, self.coefficients))), hits

    def to_json(self) -> str:
        """Serialize the model to JSON, so it can be reused on other corpora or have its terms edited by hand."""
        lexicon_fields = {
            "terms": dict(sorted(self.lexicon.weights.items())),
            "harmless": sorted(self.lexicon.harmless),
        }
        return json.dumps(
            {"coefficients": list(self.coefficients), **lexicon_fields},
            ensure_ascii=False,
            indent=1,
        )

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        """Deserialize a model produced by `to_json`."""
        payload = json.loads(text)
        return cls(
            Lexicon(payload["terms"], frozenset(payload["harmless"])),
            tuple(payload["coefficients"]),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `hits`, with spans measured in code points. An empty text has no hits."""
    assessment = _assessment_column(docs, model)
    return docs.withColumns({"score": assessment["score"], "hits": assessment["hits"]})


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, unchanged."""
    return docs.filter(_assessment_column(docs, model)["score"] < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_docs: int = MAX_TRAINING_DOCS,
) -> ToxicityModel:
    """Fit a model on at most `max_docs` labelled documents. The lexicon is empty unless both classes are present."""
    spark = docs.sparkSession
    sample = deduplicate_sample(
        sample_labelled_docs(docs, labels, label_column, max_docs)
    )
    lexicon = learn_lexicon(sample)
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)
    features = map_texts(
        spark,
        lambda text: _extract_features(broadcast_lexicon.value, text)[0],
        "array<double>",
    )
    rows = sorted(sample.select("label", features).collect())
    feature_matrix = np.array([row[1] for row in rows]).reshape(
        len(rows), len(DEFAULT_COEFFICIENTS)
    )
    return ToxicityModel(
        lexicon, _fit_coefficients(feature_matrix, np.array([row[0] for row in rows]))
    )


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Learn a lexicon of toxic terms from the output of `sample_labelled_docs`.

    Harmless words can co-occur with abuse, as in an abusive author's signature. A discriminative word therefore becomes
    a term only if it ranks among the top few in some toxic document, and a stem needs votes from several documents.
    """
    spark = sample.sparkSession
    words = map_texts(spark, lambda text: list(_distinct_words(text)), "array<string>")
    occurrences = sample.select("label", words.alias("words")).select(
        "label", explode_outer("words").alias("word")
    )
    word_counts = occurrences.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    vocabulary = materialize(
        word_counts.filter(length("word") <= _MAX_TERM_LENGTH), "vocabulary"
    )

    weights = _select_terms_by_vote(
        _find_discriminative_words(vocabulary), sample.filter("label = 1")
    )
    broadcast_lexicon = spark.sparkContext.broadcast(Lexicon(weights))

    def is_fuzzy_match(word: bytes) -> bool:
        match = broadcast_lexicon.value.match(word.decode())
        return match is not None and match.edits > 0

    clean_words = vocabulary.filter("clean >= 2 AND clean > toxic")
    harmless = clean_words.filter(
        map_texts(spark, is_fuzzy_match, "boolean", "word")
    ).orderBy(desc("clean"), "word")
    return Lexicon(weights, frozenset(row.word for row in harmless.take(MAX_HARMLESS)))


def _select_terms_by_vote(
    candidates: Sequence[Row], toxic_docs: DataFrame
) -> dict[str, float]:
    """Return the weights of the terms selected when each toxic document votes for its top-ranked candidates."""
    spark = toxic_docs.sparkSession
    ranks = spark.sparkContext.broadcast(
        {row.word: rank for rank, row in enumerate(candidates)}
    )

    def get_top_ranks(text: bytes) -> list[int]:
        return sorted(map(ranks.value.get, ranks.value.keys() & _distinct_words(text)))[
            :_VOTES_PER_DOC
        ]

    votes = toxic_docs.select(map_texts(spark, get_top_ranks, "array<int>")).collect()
    candidates_by_doc = [
        [candidates[rank] for rank in top_ranks] for (top_ranks,) in sorted(votes)
    ]
    stem_votes = Counter(
        stem
        for doc_candidates in candidates_by_doc
        for stem in {row.stem for row in doc_candidates}
    )
    selected = (row for doc_candidates in candidates_by_doc for row in doc_candidates)
    return {
        row.word: row.weight
        for row in selected
        if row.stem is None or stem_votes[row.stem] >= _MIN_TOXIC_DOCS
    }


def _find_discriminative_words(vocabulary: DataFrame) -> list[Row]:
    """Return each `word` significantly associated with toxic documents, ordered by descending `weight`.

    A word too rare to be significant on its own inherits the weight of a `stem`, which pools the counts of its forms.
    """
    total_toxic, total_clean = vocabulary.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return []
    base_rate = total_toxic / (total_toxic + total_clean)

    forms = vocabulary.withColumn("ending", explode(lit(list(range(_MAX_ENDING + 1)))))
    forms = forms.withColumn("stem", expr("left(word, length(word) - ending)")).filter(
        length("stem") >= _MIN_STEM
    )
    stems = forms.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    stems = _select_discriminative_keys(
        materialize(stems.filter(col("toxic") >= _MIN_TOXIC_DOCS), "stems"),
        "stem",
        base_rate,
    )
    stem_matches = forms.filter("toxic > clean").join(broadcast(stems), "stem")

    candidates = stem_matches.unionByName(
        _select_discriminative_keys(vocabulary, "word", base_rate),
        allowMissingColumns=True,
    )
    best = candidates.groupBy("word").agg(
        expr("max(struct(stem IS NULL, weight, stem)) AS best")
    )
    return (
        best.select("word", "best.weight", "best.stem")
        .orderBy(desc("weight"), "word")
        .take(MAX_TERMS)
    )


def _select_discriminative_keys(
    counts: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Return each `key` whose toxicity rate is significantly above `base_rate`, with its `weight`."""
    toxic, clean = col("toxic"), col("clean")
    weight = ((toxic + 2 * base_rate) / (toxic + clean + 2) - base_rate) / (
        1 - base_rate
    )

    def llr_term(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / ((toxic + clean) * expected_rate))
        ).otherwise(0)

    # Correct for multiple testing: about one tested key would reach this log-likelihood ratio (LLR) by chance.
    tested = counts.filter(toxic >= _MIN_TOXIC_DOCS)
    is_significant = llr_term(toxic, base_rate) + llr_term(
        clean, 1 - base_rate
    ) >= math.log(max(1, tested.count()))
    selected = tested.filter(is_significant & (weight >= _MIN_WEIGHT)).select(
        key, weight.alias("weight")
    )
    return selected.orderBy(desc("weight"), key).limit(MAX_TERMS)


def _distinct_words(text: bytes) -> set[str]:
    return set(split_words(lower_case(text)))


def _extract_features(lexicon: Lexicon, text: bytes) -> tuple[list[float], list[Hit]]:
    """Return a text's feature vector, in coefficient order, and its lexicon hits."""
    lowered = lower_case(text)
    words = split_words(lowered)
    hits = lexicon.find(lowered, words)
    exact_score = sum(hit.abuse for hit in hits if not hit.edits)
    fuzzy_score = sum(
        hit.abuse * _EXTRA_EDIT_DECAY ** (hit.edits - 1) for hit in hits if hit.edits
    )
    quotation_score = sum(hit.quotation for hit in hits)
    return [
        1.0,
        *map(math.log1p, (exact_score, fuzzy_score, quotation_score, len(words) / 100)),
    ], hits


def _fit_coefficients(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method, with a unit normal prior centred on `DEFAULT_COEFFICIENTS`."""
    coefficients = prior = np.array(DEFAULT_COEFFICIENTS)

    def loss(candidate: np.ndarray) -> float:
        margins = features @ candidate
        return (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + np.sum((candidate - prior) ** 2) / 2
        )

    while True:
        probabilities = sigmoid(features @ coefficients)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) + prior - coefficients
        )
        while not loss(coefficients + step) < loss(coefficients):
            step /= 2
            if np.abs(step).max() < 1e-8:
                return tuple(coefficients.tolist())
        coefficients = coefficients + step


def _assessment_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs.sparkSession,
        lambda text: broadcast_model.value.assess(text),
        _ASSESSMENT_TYPE,
    )
