"""Count the word pieces of greedy longest-match tokenisation in linear time, without building the pieces.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), but stores only the number of pieces that
each failure link pops instead of the list of pieces.
"""

import base64
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame

from txnrisk.llm.documents import map_text_batches

# Prefix that marks word-initial pieces. All other pieces are continuations.
WORD_START = b" "

# Size of the per-batch LRU cache of piece counts by word.
_WORD_CACHE_SIZE = 1 << 16

_ROOT, _NO_LINK = 0, -1


def read_rank_file(path: str | Path) -> list[bytes]:
    """Read the pieces of a byte-level vocabulary with one `<base64 piece> <rank>` entry per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    ]


def read_word_piece_file(path: str | Path) -> list[bytes]:
    """Read a WordPiece vocabulary with one piece per line, where `##` marks continuation pieces."""
    return [
        line[2:] if line.startswith(b"##") else WORD_START + line
        for line in Path(path).read_bytes().split()
    ]


class PieceAutomaton:
    """A vocabulary trie with failure links. On a mismatch, the failure link pops the pieces that greedy matching
    would emit and leads to the node for the remaining suffix, so matching never backtracks.
    """

    def __init__(self, vocab: Iterable[bytes]) -> None:
        self._edges: list[dict[int, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in vocab}
        self._links, self._pops = [_NO_LINK] * len(self._edges), [0] * len(self._edges)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _ROOT, 1
                else:
                    self._links[node], self._pops[node] = self._follow(
                        self._links[parent], byte, self._pops[parent]
                    )
                queue.append(node)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching fails."""
        node, n_pieces = _ROOT, 0
        for byte in WORD_START + word:
            if child := self._edges[node].get(byte):
                node = child
                continue
            node, n_pieces = self._follow(node, byte, n_pieces)
            if node == _NO_LINK:
                return 0
        while node not in (_ROOT, _NO_LINK):
            node, n_pieces = self._links[node], n_pieces + self._pops[node]
        return n_pieces if node == _ROOT else 0

    def _insert(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _follow(self, node: int, byte: int, n_pieces: int) -> tuple[int, int]:
        """Follow failure links until `byte` can be consumed. Return the next node and the updated piece count."""
        while node != _NO_LINK and byte not in self._edges[node]:
            node, n_pieces = self._links[node], n_pieces + self._pops[node]
        return (
            (_NO_LINK, 0) if node == _NO_LINK else (self._edges[node][byte], n_pieces)
        )


def count_tokens(docs: DataFrame, vocab: Iterable[bytes]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` in one pass without a shuffle. All counts are 0 for empty text.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenised counts as one
    unknown token. The broadcast size depends only on the vocabulary.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(PieceAutomaton(vocab))

    def count_batch(texts: Iterator[bytes]) -> list[tuple[int, int, int]]:
        count_pieces = lru_cache(_WORD_CACHE_SIZE)(automaton.value.count)
        piece_counts = (list(map(count_pieces, text.split())) for text in texts)
        return [
            (len(counts), sum(counts) + counts.count(0), counts.count(0))
            for counts in piece_counts
        ]

    counts_col = map_text_batches(
        docs.sparkSession,
        count_batch,
        "n_words bigint, n_tokens bigint, n_unknown bigint",
    )
    return docs.withColumns(
        {name: counts_col[name] for name in ("n_words", "n_tokens", "n_unknown")}
    )
