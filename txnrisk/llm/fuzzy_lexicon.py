"""Look up misspelt words by running a Levenshtein automaton over the trie of a lexicon."""

from array import array
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

# Memory limit above which the state cache is cleared, and the estimated size of each cached transition.
_MAX_BYTES = 96 * 1024 * 1024
_TRANSITION_BYTES = 200

_ROOT = 0


class Match(NamedTuple):
    """A lexicon term and its Levenshtein distance from the query word."""

    edits: int
    term: str


def max_edit_distance(term: str) -> int:
    """Return the edit limit for `term`. Short terms must match exactly, as near matches are usually other words."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass(slots=True)
class _TrieNode:
    children: dict[str, int] = field(default_factory=dict)
    term: str | None = None
    # Maximum edit distance allowed by any term at or below this node.
    budget: int = 0


@dataclass(eq=False, slots=True)
class _State:
    nodes: bytes
    edits: bytes
    match: Match | None
    successors: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    """A lazily built DFA for the intersection of a Levenshtein automaton with a trie of terms.

    Each state holds the trie nodes reachable from the input prefix, with their minimum edit distances. Once a
    transition is cached, each character costs one lookup, regardless of the lexicon size.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self._trie = [_TrieNode()]
        for term in terms:
            self._insert(term)
        self._restart()

    def nearest(self, word: str) -> Match | None:
        """Return the closest term within its edit limit of `word`, or None. Ties are broken by code point order."""
        if self._bytes > _MAX_BYTES:
            self._restart()
        state = self._start
        for char in word:
            state = state.successors.get(char) or self._step(state, char)
            if not state.nodes:
                return None
        return state.match

    def _insert(self, term: str) -> None:
        path = [self._trie[_ROOT]]
        for char in term:
            if path[-1].children.setdefault(char, len(self._trie)) == len(self._trie):
                self._trie.append(_TrieNode())
            path.append(self._trie[path[-1].children[char]])
        path[-1].term = term
        for node in path:
            node.budget = max(node.budget, max_edit_distance(term))

    def _restart(self) -> None:
        self._states: dict[tuple[bytes, bytes], _State] = {}
        self._bytes = 0
        self._start = self._state_of([(_ROOT, 0)])

    def _step(self, state: _State, char: str) -> _State:
        """Compute and cache the transition on `char`. A match is free; an insertion or substitution costs one edit."""
        frontier = []
        for node_id, edits in zip(array("I", state.nodes), state.edits):
            node = self._trie[node_id]
            if char in node.children:
                frontier.append((node.children[char], edits))
            if edits < node.budget:
                frontier.extend(
                    (next_id, edits + 1)
                    for next_id in (node_id, *node.children.values())
                )
        self._bytes += _TRANSITION_BYTES
        state.successors[char] = self._state_of(frontier)
        return state.successors[char]

    def _state_of(self, frontier: list[tuple[int, int]]) -> _State:
        """Get or create the state for the `frontier` nodes and those reachable by deletions (the epsilon closure)."""
        min_edits, matches = {}, []
        while frontier:
            node_id, edits = frontier.pop()
            node = self._trie[node_id]
            if edits < min_edits.get(node_id, node.budget + 1):
                min_edits[node_id] = edits
                if edits < node.budget:
                    frontier.extend(
                        (child_id, edits + 1) for child_id in node.children.values()
                    )
                if node.term is not None and edits <= max_edit_distance(node.term):
                    matches.append(Match(edits, node.term))
        node_ids = array("I", sorted(min_edits))
        cache_key = node_ids.tobytes(), bytes(map(min_edits.get, node_ids))
        if cache_key not in self._states:
            self._states[cache_key] = _State(*cache_key, min(matches, default=None))
            self._bytes += sum(map(len, cache_key))
        return self._states[cache_key]
