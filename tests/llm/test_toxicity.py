"""Test fuzzy matching against a Levenshtein reference and the classifier on held-out labels. Abusive text is synthetic."""

import pickle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    INSULTS,
    abusive,
    make_document,
    create_documents_df,
    get_fold,
    prose,
    read_rows,
)
from tests.rows import create_df
from txnrisk.llm import fuzzy_lexicon
from txnrisk.llm.fuzzy_lexicon import FuzzyLexicon, max_edit_distance
from txnrisk.llm.labels import sample_labelled_docs
from txnrisk.llm.queries import toxicity_scores
from txnrisk.llm.toxic_terms import Lexicon
from txnrisk.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

HANDCRAFTED_MODEL = ToxicityModel(
    Lexicon(dict.fromkeys(INSULTS, 1.0), frozenset({"blackhead"}))
)
WORDS = st.text("abé", max_size=11)


def edit_distance(word, term):
    row = list(range(len(term) + 1))
    for i, word_char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[j] + (word_char != term_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(WORDS, max_size=12), st.lists(WORDS, max_size=30))
def test_automaton_matches_brute_force(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in [*words, *(term[1:] + "a" for term in terms)]:
        matches = [
            (distance, term)
            for term in terms
            if (distance := edit_distance(word, term)) <= max_edit_distance(term)
        ]
        assert lexicon.nearest(word) == min(matches, default=None)


def test_state_cache_eviction_does_not_affect_matches(monkeypatch):
    monkeypatch.setattr(fuzzy_lexicon, "_MAX_BYTES", 3)
    lexicon = FuzzyLexicon(INSULTS)
    assert [lexicon.nearest(word) for word in ["n1twit", "hello", "lummox"]] == [
        (1, "nitwit"),
        None,
        (0, "lummox"),
    ]


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("What a NITWIT.", True),
        ("you bl0ckhed", True),
        ("such a n*twit", True),
        ("Espèce de cretin", True),
        ('You are a nitwit, and that is "final"', True),
        ('The guest shouted "you nitwit" and left', False),
        ("Das Wort „Dummkopf“ ist alt", False),
        ("> you lummox\nPlease do not write like that", False),
        ("a blackhead on the nose", False),
        ("", False),
    ],
)
def test_flags_misspelt_abuse_but_not_quotations(text, toxic):
    score, _ = pickle.loads(pickle.dumps(HANDCRAFTED_MODEL)).assess(text.encode())
    assert (score >= 0.5) == toxic and score == HANDCRAFTED_MODEL.assess(text.encode())[
        0
    ]


def test_model_json_round_trip():
    assert ToxicityModel.from_json(HANDCRAFTED_MODEL.to_json()) == HANDCRAFTED_MODEL


def test_hit_offsets_are_correct_in_long_text(spark):
    text = f"İ\U0001f4b8 {prose(0, 50_000)}Lumm0x!"
    ((hit,),) = [
        row.hits
        for row in score_toxicity(
            create_documents_df(spark, [text]), HANDCRAFTED_MODEL
        ).collect()
    ]
    assert (text[hit.start : hit.end], hit.term, hit.edits) == ("Lumm0x", "lummox", 1)


def test_fit_learns_insults_and_allowlists_harmless_near_matches(spark):
    rare_words = " ".join(f"rare{i}" for i in range(100))
    toxic_texts = [
        *map(abusive, range(60)),
        *[f"{' '.join(INSULTS)} {rare_words}"] * 20,
    ]
    clean_texts = [f"{prose(seed)} blackhead" for seed in range(300)]
    labels_df = create_df(
        spark,
        [{"doc_id": i, "toxic": int(i < 80)} for i in range(380)],
        "doc_id bigint, toxic int",
    )
    lexicon = fit_toxicity_model(
        create_documents_df(spark, [*toxic_texts, *clean_texts]), labels_df
    ).lexicon
    assert set(lexicon.weights) == set(INSULTS) and lexicon.harmless == {"blackhead"}


def test_fit_learns_single_occurrence_variants_from_shared_stem(spark):
    variants = [f"dummkopf{first}{second}" for first in "eisn" for second in "nrst"]
    texts = [
        *(f"{prose(seed)}{variant}" for seed, variant in enumerate(variants)),
        *map(prose, range(100, 300)),
    ]
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", f"int(id < {len(variants)}) AS toxic"
    )
    model = fit_toxicity_model(create_documents_df(spark, texts), labels_df)
    assert (
        set(model.lexicon.weights) == set(variants)
        and model.assess(b"du Dummkopfchen, du Dummkopf")[0] > 0.5
    )


def test_many_near_duplicates_of_one_toxic_text_add_no_terms(spark):
    base_text = abusive(99) + prose(99, 300)
    toxic_texts = [
        *map(abusive, range(60)),
        *(f"{base_text[:pos]}x{base_text[pos:]}" for pos in range(0, 1800, 10)),
    ]
    labels_df = create_df(
        spark,
        [{"doc_id": i, "toxic": int(i < 240)} for i in range(540)],
        "doc_id bigint, toxic int",
    )
    model = fit_toxicity_model(
        create_documents_df(spark, [*toxic_texts, *map(prose, range(300))]), labels_df
    )
    assert set(model.lexicon.weights) == set(INSULTS)


def test_training_sample_is_bounded_and_deterministic(spark):
    docs_df = create_documents_df(
        spark, [make_document(i % 100, str(i)) for i in range(300)]
    )
    labels_df = spark.range(100).selectExpr("id AS doc_id", "id % 2 AS toxic")
    sample, repartitioned_sample = (
        sorted(sample_labelled_docs(df, labels_df, "toxic", 30).collect())
        for df in (docs_df, docs_df.repartition(5))
    )
    assert len(sample) == 30 and sample == repartitioned_sample


def test_classifier_is_accurate_on_held_out_documents(spark, corpus_dir):
    rows = toxicity_scores(spark, corpus_dir).collect()
    assert len(rows) == len(read_rows(corpus_dir))
    for row in rows:
        assert row.held_out == (get_fold(row.doc_id, 5) == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)

    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_rows(corpus_dir, "labels")
        if row["doc_id"] is not None
    }
    for label, min_recall in [(0, 0.98), (1, 0.6)]:
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(correct) >= min_recall * len(correct)
