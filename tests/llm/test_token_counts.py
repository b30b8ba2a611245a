"""Test the token-counting automaton against quadratic greedy matching and the `tokenizers` WordPiece model."""

import os
import re
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.comparison import assert_rows
from tests.llm.corpus import create_documents_df, prose, read_rows
from txnrisk.llm.queries import VOCABULARY_FILE, word_piece_counts
from txnrisk.llm.token_counts import (
    PieceAutomaton,
    count_tokens,
    read_rank_file,
    read_word_piece_file,
)


def count_tokens_greedy(word: bytes, vocab: set[bytes]) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (
                length
                for length in range(len(remaining), 0, -1)
                if remaining[:length] in vocab
            ),
            0,
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.sets(st.from_regex(rb" ?[ab]{0,4}", fullmatch=True), min_size=4, max_size=14),
    st.lists(st.from_regex(rb"[ab]{1,12}", fullmatch=True), min_size=5, max_size=20),
)
def test_automaton_matches_greedy_reference_for_any_vocabulary(vocab, words):
    automaton = PieceAutomaton(vocab)
    assert [automaton.count(word) for word in words] == [
        count_tokens_greedy(word, vocab) for word in words
    ]


def test_automaton_handles_greedy_worst_case_in_linear_time():
    assert (
        PieceAutomaton([b" ", b"a", b"a" * 5000 + b"b"]).count(b"a" * 300_000)
        == 300_001
    )


def test_counts_match_greedy_reference(spark, corpus_dir):
    vocab = set(
        read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )
    count_word_tokens = cache(lambda word: count_tokens_greedy(word.encode(), vocab))
    doc_words = [
        (row["doc_id"], re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
        for row in read_rows(corpus_dir)
    ]
    expected = [
        (doc_id, len(words), sum(map(count_word_tokens, words)), 0)
        for doc_id, words in doc_words
    ]
    assert_rows(word_piece_counts(spark, corpus_dir), expected)


def test_counts_match_word_piece_tokenizer_with_unknown_words(spark, tmp_path):
    vocab = "[UNK] ka lo mi ré kalo k ##a ##ka ##lo ##mi ##ne ##lomi ##ré ##su ##t ##.".split()
    (tmp_path / "vocab.txt").write_text("\n".join(vocab), encoding="utf-8")
    model = WordPiece({piece: token_id for token_id, piece in enumerate(vocab)})

    texts = [prose(seed) for seed in range(10)]
    doc_tokens = [
        [token.value for word in text.split() for token in model.tokenize(word)]
        for text in texts
    ]
    counts_df = count_tokens(
        create_documents_df(spark, texts), read_word_piece_file(tmp_path / "vocab.txt")
    )
    expected = [
        (doc_id, len(tokens), tokens.count("[UNK]"))
        for doc_id, tokens in enumerate(doc_tokens)
    ]
    assert_rows(counts_df.select("doc_id", "n_tokens", "n_unknown"), expected)
