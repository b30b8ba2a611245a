"""Test the distributed n-gram model against an in-memory reference implementation."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tests.comparison import assert_rows
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    get_fold,
    prose,
    read_rows,
)
from txnrisk.llm.language_model import in_deleted_split, score_texts
from txnrisk.llm.ngram_counts import dense_ranks
from txnrisk.llm.packed_numbers import pack_runs, unpack_runs
from txnrisk.llm.queries import language_model_scores

NUMBERS = st.integers(0, 2**64 - 1) | st.integers(250, 260) | st.just(0)


def tokenize(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), " end"]


def extract_ngrams(text, order):
    padded = [" start"] * (order - 1) + tokenize(text)
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


class ReferenceLanguageModel:
    """An n-gram model with deleted interpolation smoothing, computed one token at a time."""

    def __init__(self, retained, deleted, order):
        self.uniform = 1 / (
            len({token for text in retained + deleted for token in tokenize(text)}) + 1
        )
        self.weights = {}
        self.count(retained, order)
        for n in range(1, order + 1):
            events = defaultdict(list)
            for ngram in (
                ngram for text in deleted for ngram in extract_ngrams(text, n)
            ):
                if ctx_count := self.contexts[ngram[:-1]]:
                    events[ctx_count.bit_length()].append(
                        (self.ngrams[ngram] / ctx_count, self.probability(ngram[1:]))
                    )
            self.weights[n] = {
                bucket: self.maximise(*np.array(events[bucket]).T)
                for bucket in sorted(events)
            }
        self.count(retained + deleted, order)

    def count(self, texts, order):
        ngrams = [
            ngram
            for n in range(1, order + 1)
            for text in texts
            for ngram in extract_ngrams(text, n)
        ]
        self.ngrams, self.contexts = Counter(ngrams), Counter(
            ngram[:-1] for ngram in ngrams
        )

    @staticmethod
    def maximise(p_high, p_low, weight=0.5):
        for _ in range(2000):
            weight = (
                np.sum(weight * p_high / (weight * p_high + (1 - weight) * p_low)) + 1
            ) / (len(p_high) + 2)
        return weight

    def probability(self, ngram):
        if not ngram:
            return self.uniform
        ctx_count = self.contexts[ngram[:-1]]
        weights = self.weights[len(ngram)]
        weight = (
            np.interp(ctx_count.bit_length(), list(weights), list(weights.values()))
            if ctx_count
            else 0
        )
        return weight * self.ngrams[ngram] / max(ctx_count, 1) + (
            1 - weight
        ) * self.probability(ngram[1:])


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.lists(NUMBERS, min_size=1, max_size=5), min_size=2),
        min_size=1,
        max_size=3,
    )
)
def test_packed_numbers_round_trip(chunks):
    def flatten(runs):
        return np.array([n for run in runs for n in run], np.uint64), np.array(
            [len(run) for run in runs]
        )

    packed = pa.chunked_array([pack_runs(*flatten(runs))[1:] for runs in chunks])
    numbers, run_lengths = flatten([run for runs in chunks for run in runs[1:]])
    assert unpack_runs(packed, run_lengths).tolist() == numbers.tolist()


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(NUMBERS, min_size=1))
def test_dense_ranks_distinguishes_hashes_differing_only_in_low_bits(hashes):
    assert dense_ranks(np.array(hashes, np.uint64)).tolist() == list(
        map(sorted(set(hashes)).index, hashes)
    )


@pytest.mark.parametrize(("order", "block_tokens"), [(2, 10**6), (3, 500)])
def test_scores_match_reference_model_regardless_of_block_size(
    spark, order, block_tokens
):
    texts = [f"{prose(seed % 9, 6)}{prose(seed, seed % 40)}" for seed in range(400)] + [
        None,
        "",
        "never seen",
    ]
    df = create_documents_df(spark, texts)
    train_rows = (
        df.filter("doc_id % 3 > 0").select("text", in_deleted_split()).collect()
    )
    reference = ReferenceLanguageModel(
        *(
            [text for text, deleted in train_rows if deleted == split]
            for split in (False, True)
        ),
        order,
    )

    scores = dict(
        score_texts(df, expr("doc_id % 3 > 0"), order, block_tokens)
        .select("doc_id", "score")
        .collect()
    )
    expected = [
        sum(
            math.log10(reference.probability(ngram))
            for ngram in extract_ngrams(text, order)
        )
        for text in texts
    ]
    assert [scores[doc_id] for doc_id in range(len(texts))] == pytest.approx(
        expected, rel=1e-4
    )


def test_counts_and_base_scores_match_unigram_reference(spark, corpus_dir):
    docs = [
        (row["doc_id"], get_fold(row["doc_id"], 7) == 2, tokenize(row["text"]))
        for row in read_rows(corpus_dir)
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()

    def compute_base_score(tokens):
        return math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )

    rows = language_model_scores(spark, corpus_dir).collect()
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            compute_base_score(tokens),
        )
        for doc_id, held_out, tokens in docs
    ]
    assert_rows([row[:-1] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)
    assert sum(row.score - row.base_score for row in rows if row.held_out) >= 0


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    scores_df = score_texts(
        create_documents_df(spark, ["a b", None]), lit(None).cast("boolean")
    )
    assert_rows(
        scores_df, [(0, False, 3, 0, 0.0, 0.0, 0), (1, False, 1, 0, 0.0, 0.0, 0)]
    )
