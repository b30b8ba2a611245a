"""Test source mixing against targets computed with exact rational arithmetic."""

import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from tests.comparison import assert_rows
from tests.llm.corpus import make_document, create_documents_df, prose, read_rows
from txnrisk.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix
from txnrisk.llm.queries import MIX_CONFIG, source_mix
from txnrisk.runtime import session_settings


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def exact_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )
    targets, remaining = {}, sum(sizes.values())
    while weights:
        quotas = {
            source: Fraction(remaining * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        allocated = {
            source: 3 * sizes[source]
            for source in quotas
            if quotas[source] > 3 * sizes[source]
        } or quotas
        targets, remaining = targets | allocated, remaining - sum(allocated.values())
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in allocated
        }
    return targets


def test_every_source_meets_its_exact_budget(spark, corpus_dir):
    docs = read_rows(corpus_dir)
    sizes = Counter()
    sampled_words = Counter()
    for row in docs:
        sizes[row["source"]] += count_words(row["text"])
    targets = exact_targets(sizes)

    rows = source_mix(spark, corpus_dir).collect()
    expected = [
        (
            d["doc_id"],
            count_words(d["text"]),
            sizes[d["source"]],
            float(targets[d["source"]]),
        )
        for d in docs
    ]
    assert_rows([row[:4] for row in rows], expected)
    for row in rows:
        sampled_words[row.source] += row.taken
        full_epochs = row.target // max(1, row.source_size)
        assert full_epochs * row.size <= row.taken <= min(3, full_epochs + 1) * row.size
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in rows if row.size and row.taken % row.size
            ).values(),
            default=0,
        )
        <= 1
    )


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark, odd_corpus):
    planned_words, actual_words = Counter(), Counter()
    for row in plan_mix(odd_corpus.documents, MIX_CONFIG).collect():
        planned_words[row.doc_id, row.source] += row.taken
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rows = mix_sources(odd_corpus.documents.repartition(5), MIX_CONFIG).collect()

    input_docs = read_rows(odd_corpus.root)
    for row in rows:
        actual_words[row.doc_id, row.source] += count_words(row.text)
        assert (
            row.size == count_words(row.text)
            and row.n_chars == len(row.text)
            and row["a.b"] == row.key == "mine"
        )
        assert any(
            d["doc_id"] == row.doc_id and (d["text"] or "").startswith(row.text)
            for d in input_docs
        )
    assert actual_words == planned_words and {row.epoch for row in rows} == {0, 1, 2}


@pytest.mark.parametrize(
    ("share", "expected"),
    [(0.5, [("a", 375), (None, 1125)]), (9.0, [("a", 2000), (None, 2000)])],
)
def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(
    spark, share, expected
):
    df = create_documents_df(
        spark,
        [
            make_document(i, prose(i, 10), source=["a", "b", None][i % 3])
            for i in range(300)
        ],
    )
    mixed_df = mix_sources(
        df,
        MixConfig(named_weights({"a": 1, None: 3, "absent": 5}), share, max_epochs=2),
    )
    assert_rows(mixed_df.groupBy("source").sum("size"), expected)


def test_sampling_is_uniform_within_source_and_varies_by_seed(spark):
    df = create_documents_df(spark, ["word"] * 2000)
    first_ids, second_ids = (
        {
            row.doc_id
            for row in mix_sources(
                df, MixConfig(named_weights({}, others=1), 0.5, seed=seed)
            ).collect()
        }
        for seed in (1, 2)
    )
    assert len(first_ids) == len(second_ids) == 1000
    assert (
        400 < len(first_ids & second_ids) < 600
        and 400 < sum(doc_id < 1000 for doc_id in first_ids) < 600
    )


def test_budget_is_exact_when_cutoff_falls_within_duplicate_rows(spark):
    docs_df = create_documents_df(
        spark, [make_document(None, "a b c", lang=str(i % 2)) for i in range(1000)]
    )
    config = MixConfig(named_weights({}, others=1), share=4400 / 3000)
    assert Counter(row.taken for row in plan_mix(docs_df, config).collect()) == {
        6: 466,
        5: 1,
        3: 533,
    }

    baseline_rows, repartitioned_rows = (
        mix_sources(df, config).collect() for df in (docs_df, docs_df.repartition(3))
    )
    assert sum(count_words(row.text) for row in baseline_rows) == 4400
    assert_rows(baseline_rows, repartitioned_rows)
