"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the next lower order, down to a uniform distribution over
the vocabulary plus one unknown token:

    P_n(word | context) = weight * count(context, word) / count(context) + (1 - weight) * P_n-1(word | shorter context)

The weight depends on the order and on the context's count bucket, and is 0 for unseen contexts. A fraction of the
training documents (the deleted split) is held out of the counts, and expectation-maximisation (EM) fits the weights
that maximise their likelihood, one order at a time. The final model pools the counts of all training documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, when, xxhash64

from txnrisk.llm.documents import text_or_empty
from txnrisk.llm.ngram_counts import BLOCK_TOKENS, Block, CountedCorpus, CorpusSplit

ORDER = 3

# Contexts share a weight if their counts have the same bit length. Bucket 0 holds unseen contexts.
BUCKETS = 64

# Fitting a weight only requires each token's ratio of the two interpolated estimates. Ratios are binned on a log scale
# with this many cells per doubling, which keeps the histogram size bounded regardless of the token count.
_CELLS_PER_DOUBLING = 16
_MIN_LIKELIHOOD_RATIO = 2.0**-70
_TOLERANCE = 1e-10

_LIKELIHOOD_RATIOS_SCHEMA = "bucket bigint, cell bigint, tokens bigint, ratios double"
_SCORES_SCHEMA = "doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"


@dataclass(frozen=True)
class InterpolationModel:
    """Training corpus statistics and the per-bucket interpolation weights for each order fitted so far."""

    documents: int
    tokens: int
    vocabulary_size: int
    weights: Sequence[np.ndarray] = ()

    def estimates(
        self, block: Block, counts: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every token's context bucket and maximum-likelihood estimate, one order at a time."""
        context_counts = np.full(len(block.tokens), float(self.tokens))
        for ngram_counts in counts:
            yield np.frexp(context_counts)[1], ngram_counts / np.maximum(
                context_counts, 1
            )
            # Every document has an end-of-document token, so a context's count equals its count as an n-gram.
            context_counts = block.preceding(ngram_counts, at_start=self.documents)

    def probabilities(
        self, estimates: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray | float:
        """Interpolate the estimates, consuming only the orders that have fitted weights."""
        interpolated = 1 / (self.vocabulary_size + 1)
        for weights, (buckets, estimate) in zip(self.weights, estimates):
            interpolated = interpolated + weights[buckets] * (estimate - interpolated)
        return interpolated


def in_deleted_split() -> Column:
    """Select a 10% holdout by text hash, so that exact duplicates cannot leak across splits."""
    return pmod(xxhash64(text_or_empty()), lit(10)) == 0


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Train on the rows where `is_training` is true, and score every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-document token, which is the
    only token of an empty text. Each output row has `doc_id`, `trained_on`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens` and two log10 probabilities of the text: `score`, and `unigram_score` from a unigram
    model with add-one smoothing. Other columns are dropped. Without training rows, every token is out of vocabulary
    and both scores are 0.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, not {order}")
    training_split = when(in_deleted_split(), CorpusSplit.DELETED.value).otherwise(
        CorpusSplit.RETAINED.value
    )
    corpus = CountedCorpus(
        docs,
        when(is_training, training_split).otherwise(CorpusSplit.UNCOUNTED.value),
        order,
        block_tokens,
    )
    model = fit_interpolation(corpus, order)
    scores_df = corpus.map_all(partial(_score_block, model), _SCORES_SCHEMA)
    return scores_df.withColumn("train_tokens", lit(model.tokens).cast("bigint"))


def fit_interpolation(corpus: CountedCorpus, order: int) -> InterpolationModel:
    """Fit the weights on the held-out split, in one pass per order, and return a model for use with pooled counts."""
    model = InterpolationModel(
        corpus.documents[CorpusSplit.RETAINED],
        corpus.tokens[CorpusSplit.RETAINED],
        corpus.vocabulary_size,
    )
    for _ in range(order):
        cells = corpus.map_deleted(
            partial(_aggregate_likelihood_ratios, model), _LIKELIHOOD_RATIOS_SCHEMA
        ).groupBy("bucket", "cell")
        rows = sorted(
            cells.agg(F.sum("tokens"), F.sum("ratios") / F.sum("tokens")).collect()
        )
        buckets, _, token_counts, ratios = np.reshape(rows, (len(rows), 4)).T
        model = replace(
            model,
            weights=[
                *model.weights,
                _maximise_likelihood(buckets.astype(int), token_counts, ratios),
            ],
        )
    doc_count = model.documents + corpus.documents[CorpusSplit.DELETED]
    token_counts = model.tokens + corpus.tokens[CorpusSplit.DELETED]
    return replace(model, documents=doc_count, tokens=token_counts)


def _aggregate_likelihood_ratios(
    model: InterpolationModel, block: Block, counts: Iterator[np.ndarray]
) -> pa.Table:
    """Aggregate a block's likelihood ratios of the next order to the orders fitted so far, by bucket and cell."""
    estimates = model.estimates(block, counts)
    lower_order_probs = model.probabilities(estimates)
    buckets, estimate = next(estimates)
    ratios = estimate / lower_order_probs
    cells = np.rint(
        _CELLS_PER_DOUBLING * np.log2(np.maximum(ratios, _MIN_LIKELIHOOD_RATIO))
    )
    token_ratios = pa.table(
        {
            "bucket": buckets.astype(np.int64),
            "cell": cells.astype(np.int64),
            "ratio": ratios,
        }
    )
    histogram = token_ratios.group_by(["bucket", "cell"], use_threads=False).aggregate(
        [("ratio", "count"), ("ratio", "sum")]
    )
    return histogram.rename_columns({"ratio_count": "tokens", "ratio_sum": "ratios"})


def _maximise_likelihood(
    buckets: np.ndarray, token_counts: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Fit per-bucket weights by EM. Add-one smoothing keeps them within (0, 1), so no text has zero probability."""
    bucket_sizes = np.bincount(buckets, token_counts, BUCKETS)
    weights = np.full(BUCKETS, 0.5)
    prev_weights = np.zeros(BUCKETS)
    while np.abs(weights - prev_weights).max() > _TOLERANCE:
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            BUCKETS,
        )
        weights, prev_weights = (expected_counts + 1) / (bucket_sizes + 2), weights

    observed_buckets = np.flatnonzero(bucket_sizes[1:]) + 1
    if len(observed_buckets):
        weights = np.interp(
            np.arange(BUCKETS), observed_buckets, weights[observed_buckets]
        )
    weights[0] = 0.0
    return weights


def _score_block(
    model: InterpolationModel, block: Block, counts: Iterator[np.ndarray]
) -> pa.Table:
    counts = list(counts)
    unigram_probs = (counts[0] + 1) / (model.tokens + model.vocabulary_size + 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trained_on": np.full(
                len(block.lengths), block.part != CorpusSplit.UNCOUNTED
            ),
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
            "score": np.add.reduceat(
                np.log10(model.probabilities(model.estimates(block, counts))),
                block.starts,
            ),
        }
    )
