"""Test the quality classifier on held-out labels and the rules against a Python reference. Low-quality text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_rows
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    get_fold,
    odd_tables,
    prose,
    read_rows,
    write_corpus,
)
from tests.rows import create_df
from txnrisk.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
    sigmoid,
)
from txnrisk.llm.quality_rules import (
    SIGNALS,
    drop_low_quality,
    evaluate_quality,
    compute_merged_quartiles,
    sketch_signals,
)
from txnrisk.llm.queries import quality_scores, quality_verdicts, toxicity_scores


def test_additive_model_learns_nonlinear_effects():
    rng = np.random.default_rng(0)
    inputs = rng.uniform(-2, 2, (12_000, 3))
    true_probs = sigmoid(2 * np.sin(2 * inputs[:, 0]) + inputs[:, 1] ** 2 - 1)
    labels = (rng.random(len(inputs)) < true_probs).astype(int)
    model = fit_additive_model(inputs[:10_000], labels[:10_000])
    assert (
        np.abs(model.probabilities(inputs[10_000:]) - true_probs[10_000:]).mean() < 0.05
    )


@pytest.mark.parametrize(("pairs", "learned"), [(0, False), (1, True)])
def test_learning_xor_requires_pairwise_interaction(pairs, learned):
    inputs = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((inputs[:, 1] > 0) != (inputs[:, 3] > 0)).astype(int)
    model = fit_additive_model(
        inputs[:3000], labels[:3000], BoostingParams(pairs=pairs)
    )
    accuracy = np.mean((model.probabilities(inputs[3000:]) > 0.5) == labels[3000:])
    assert (
        accuracy > 0.95 and model.terms[-1].features == (1, 3)
        if learned
        else accuracy < 0.6
    )


def test_model_json_round_trip():
    inputs = np.random.default_rng(0).normal(size=(300, 4)) * [1, 1, 1, 0]
    model = fit_additive_model(
        inputs, (inputs[:, 0] * inputs[:, 1] > 0).astype(int), BoostingParams(cycles=5)
    )
    assert (
        AdditiveModel.from_json(model.to_json()).probabilities(inputs)
        == model.probabilities(inputs)
    ).all()


@pytest.mark.parametrize(
    ("labels", "least", "most"),
    [([], 0.5, 0.5), ([1] * 20, 0.9, 1.0), ([0] * 20, 0.0, 0.1)],
)
def test_empty_or_single_class_labels_fit_constant_model(labels, least, most):
    model = fit_additive_model(np.ones((len(labels), 2)), np.array(labels))
    assert least <= model.probabilities(np.zeros((1, 2)))[0] <= most


def test_classifier_is_accurate_on_held_out_documents(spark, corpus_dir):
    rows = quality_scores(spark, corpus_dir).collect()
    assert len(rows) == len(read_rows(corpus_dir))
    for row in rows:
        assert row.held_out == (get_fold(row.doc_id, 4) == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)

    labels = {row["doc_id"]: row["quality"] for row in read_rows(corpus_dir, "labels")}
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(correct) >= 0.9 * len(correct)


@pytest.mark.parametrize(
    ("query", "folds", "fold"), [(quality_scores, 4, 2), (toxicity_scores, 5, 0)]
)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, odd_corpus_dir, tmp_path, query, folds, fold
):
    tables = odd_tables()
    modified_tables = {
        "documents": [
            row | {"lang": "xx", "source": str(row["doc_id"])}
            for row in tables["documents"]
        ],
        "labels": [
            (
                row | {"quality": 0, "toxic": 1}
                if get_fold(row["doc_id"], folds) == fold
                else row
            )
            for row in tables["labels"]
        ],
    }
    assert_rows(
        query(spark, write_corpus(tmp_path, modified_tables)),
        query(spark, odd_corpus_dir),
    )


def count_plainly(row):
    text = row["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return (
        row["doc_id"],
        len(words),
        *metrics,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


def test_rules_match_reference_counts_and_keep_clean_documents(spark, corpus_dir):
    rows = quality_verdicts(spark, corpus_dir).collect()
    assert_rows([row[:7] for row in rows], map(count_plainly, read_rows(corpus_dir)))
    assert all(row.kept == (not row.base_failed and not row.outliers) for row in rows)

    labels = {row["doc_id"]: row["quality"] for row in read_rows(corpus_dir, "labels")}
    for label in (0, 1):
        correct = [
            row.kept == label
            for row in rows
            if not row.base_failed and labels.get(row.doc_id) == label
        ]
        assert sum(correct) >= 0.97 * len(correct)


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    def make_normal_text(seed):
        return prose(seed).replace("ßa", "sa")

    def make_compound_text(seed):
        return make_normal_text(seed).replace(" ", "ungsgesellschaft ")

    groups = [
        ("en", "web", make_normal_text, 300),
        ("de", "web", make_compound_text, 60),
        ("de", "tiny", make_compound_text, 2),
    ]
    groups += [(None, None, make_normal_text, 2)]
    groups += [
        ("en", "web", make_compound_text, 1),
        ("de", "web", make_normal_text, 1),
        ("fi", "web", make_compound_text, 1),
    ]
    rows = [
        make_document(i, make_text(seed), *group)
        for i, (*group, make_text, size) in enumerate(groups)
        for seed in range(size)
    ]
    outliers_df = (
        evaluate_quality(create_documents_df(spark, rows))
        .select("doc_id", "outliers")
        .distinct()
    )
    assert_rows(outliers_df, [(i, [] if i < 4 else ["word_length"]) for i in range(7)])


def test_merged_sketch_quartiles_are_within_error_bound(spark):
    rng = random.Random(0)
    rows = [
        {"group": i % 7, "word_chars": rng.lognormvariate(i % 7, 2), "n_words": 1}
        for i in range(4000)
    ]
    sketches_df = sketch_signals(
        create_df(spark, rows, "group int, word_chars double, n_words int"), SIGNALS[:1]
    )
    (merged,) = compute_merged_quartiles(
        sketches_df.selectExpr("*", "'all' AS scope"), "scope"
    ).collect()
    exact = np.quantile([row["word_chars"] for row in rows], [0.25, 0.5, 0.75])
    assert merged.docs == 4000 and [merged.q1, merged.q2, merged.q3] == pytest.approx(
        exact, rel=0.005
    )


def test_drop_low_quality_returns_passing_rows_unchanged(odd_corpus):
    passing_ids = {
        row.doc_id
        for row in evaluate_quality(odd_corpus.documents).filter("kept").collect()
    }
    expected = [
        row.values()
        for row in read_rows(odd_corpus.root)
        if row["doc_id"] in passing_ids and row["text"]
    ]
    assert_rows(drop_low_quality(odd_corpus.documents), expected)
