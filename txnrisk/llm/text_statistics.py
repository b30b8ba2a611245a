"""Text statistics for separating prose from low-quality text in any language with space-delimited words."""

import string
from collections import Counter
from typing import NamedTuple

import numpy as np

# The bytes counted by each character statistic. UTF-8 has exactly one byte outside 0x80 to 0xBF per code point.
_BYTE_SETS_BY_STATISTIC = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]).translate(
        None, string.whitespace.encode()
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_sentence_marks": b".!?",
    "n_punctuation": string.punctuation.encode(),
}
_BYTE_CLASSES = np.array(
    [
        [byte in byte_set for byte in range(256)]
        for byte_set in _BYTE_SETS_BY_STATISTIC.values()
    ],
    np.int64,
)


class TextStatistics(NamedTuple):
    """Word, line and character counts for a text. Words are split on ASCII whitespace, and blank lines are ignored.

    `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that
    occurs more than once, including its first occurrence.
    """

    n_words: int
    n_distinct_words: int
    n_repeat_words: int
    n_lines: int
    n_dup_lines: int
    word_chars: int
    n_symbols: int
    n_capitals: int
    n_digits: int
    n_sentence_marks: int
    n_punctuation: int


STATISTICS_TYPE = ", ".join(f"{name} bigint" for name in TextStatistics._fields)


def measure_text(text: bytes) -> TextStatistics:
    """Compute the statistics of a UTF-8 text. All counts are 0 for empty text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    char_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return TextStatistics(
        n_words=len(words),
        n_distinct_words=len(set(words)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        **dict(zip(_BYTE_SETS_BY_STATISTIC, char_counts.tolist())),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
