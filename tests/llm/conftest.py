"""Shared corpus folder fixtures for the corpus operator tests."""

import pytest

from tests.llm import corpus
from txnrisk.llm.corpus_folder import CorpusFolder


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Corpus folder with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return corpus.write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), corpus.odd_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Corpus folder with all tables empty."""
    return corpus.write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["odd_corpus_dir", "sample_dir", "empty_corpus_dir"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case, sample and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_corpus(spark, odd_corpus_dir) -> CorpusFolder:
    return CorpusFolder(spark, odd_corpus_dir)
