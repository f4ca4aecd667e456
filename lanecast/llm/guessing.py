"""Estimate the guessing entropy of a string against an attacker who knows common password patterns.

The string is split into segments, each a dictionary word, a date, a repeat, a keyboard walk or a brute-force span. A
segment costs the bits needed to encode its kind plus the bits to identify it within that kind. Dynamic programming
finds the minimum-cost segmentation in linear time, so values of any length are scored without truncation.
"""

import math
import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

MAX_PERIOD = 12
MIN_WORD_LENGTH, MAX_WORD_LENGTH = 3, 24

# US keyboard layout, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Maps uppercase letters and common leetspeak substitutions to lowercase letters.
_UNLEET_TABLE = str.maketrans(
    string.ascii_uppercase + "013457@$!", string.ascii_lowercase + "oieastasi"
)

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DATE_ORDERS = ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR))
_SHORT_DATE_ORDERS = tuple(
    tuple(r"\d\d" if part == _YEAR else part for part in order)
    for order in _DATE_ORDERS
)
# One regex per date format, paired with log2 of the number of dates that format can represent.
_DATE_PATTERNS = tuple(
    (
        re.compile("|".join(separator.join(order) for order in orders), re.ASCII),
        math.log2(count),
    )
    for orders, separator, count in (
        ([[_YEAR]], "", 200),
        (_SHORT_DATE_ORDERS, "", 3 * 100 * 366),
        (_DATE_ORDERS, "", 3 * 200 * 366),
        (_DATE_ORDERS, "[-./_]", 4 * 3 * 200 * 366),
    )
)

KIND_BITS = math.log2(5)
WALK_START_BITS = math.log2(len(_KEY_POSITIONS))
WALK_STEP_BITS = math.log2(len(_ADJACENT_KEY_OFFSETS)) / 2
REPEAT_START_BITS = math.log2(MAX_PERIOD)
REPEAT_STEP_BITS = 0.125


class Segment(NamedTuple):
    """The substring from ``start`` to ``end`` (exclusive), matched by one ``kind`` of pattern."""

    kind: str
    start: int
    end: int


def brute_force_bits(char: str) -> float:
    """Return the bits to brute-force a character within its class: digits, same-case letters, symbols or non-ASCII."""
    if not char.isascii():
        return 7.0
    return math.log2(10 if char.isdigit() else 26 if char.isalpha() else 33)


def are_adjacent_keys(first: str, second: str) -> bool:
    """Return whether two characters are on adjacent keyboard keys."""
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return False
    return (
        _KEY_POSITIONS[second][0] - _KEY_POSITIONS[first][0],
        _KEY_POSITIONS[second][1] - _KEY_POSITIONS[first][1],
    ) in _ADJACENT_KEY_OFFSETS


class EntropyEstimator:
    """Estimates guessing entropy, assuming a dictionary attack that tries ``words`` in the given order."""

    def __init__(self, words: Sequence[str]):
        self._ranks: dict[str, int] = {}
        for rank, word in enumerate(words, start=1):
            self._ranks.setdefault(word.translate(_UNLEET_TABLE), rank)
        self._openings = {word[:MIN_WORD_LENGTH] for word in self._ranks}

    def word_bits(self, word: str) -> float:
        """Return log2 of the word's rank, plus a bit per uppercase or leet character (or per plain one, if fewer)."""
        normalized = word.translate(_UNLEET_TABLE)
        if (
            normalized not in self._ranks
            or not MIN_WORD_LENGTH <= len(normalized) <= MAX_WORD_LENGTH
        ):
            return math.inf
        n_substitutions = sum(a != b for a, b in zip(word, normalized))
        return math.log2(self._ranks[normalized]) + min(
            n_substitutions, len(normalized) - n_substitutions + 1
        )

    def cheapest_cut(self, value: str) -> tuple[float, list[Segment]]:
        """Return log2 of the number of guesses needed, and the minimum-cost segmentation of the value."""
        normalized = value.translate(_UNLEET_TABLE)
        # DP table: for each prefix, its minimum cost and the kind and start of its last segment.
        best = [(0.0, "", 0)] + [(math.inf, "", 0)] * len(value)
        # For each pattern that extends one character at a time: the same state for prefixes ending in such a segment.
        open_segments: dict[tuple[str, int], tuple[float, str, int]] = {}
        for pos in range(len(value)):
            base_cost = best[pos][0] + KIND_BITS
            for kind, end, bits in self._whole_segments(value, normalized, pos):
                best[end] = min(best[end], (base_cost + bits, kind, pos))
            prev_open_segments = open_segments
            open_segments = {}
            for pattern, start_bits, step_bits in _candidate_patterns_at(value, pos):
                cost, kind, start = prev_open_segments.get(pattern, (math.inf, "", 0))
                open_segments[pattern] = min(
                    (cost + step_bits, kind, start),
                    (base_cost + start_bits, pattern[0], pos),
                )
            best[pos + 1] = min(best[pos + 1], *open_segments.values())

        segments, end = [], len(value)
        while end:
            _, kind, start = best[end]
            segments.append(Segment(kind, start, end))
            end = start
        return best[-1][0], segments[::-1]

    def _whole_segments(
        self, value: str, normalized: str, start: int
    ) -> Iterator[tuple[str, int, float]]:
        if normalized[start : start + MIN_WORD_LENGTH] in self._openings:
            for end in range(
                start + MIN_WORD_LENGTH, min(start + MAX_WORD_LENGTH, len(value)) + 1
            ):
                if normalized[start:end] in self._ranks:
                    yield "word", end, self.word_bits(value[start:end])
        for end, bits in match_dates_at(value, start):
            yield "date", end, bits


def match_dates_at(value: str, start: int) -> list[tuple[int, float]]:
    """Return the end offset and cost in bits of each date that matches at ``start``."""
    return [
        (match.end(), bits)
        for pattern, bits in _DATE_PATTERNS
        if (match := pattern.match(value, start))
    ]


def _candidate_patterns_at(
    value: str, pos: int
) -> Iterator[tuple[tuple[str, int], float, float]]:
    """Yield each pattern the character at ``pos`` can belong to, with the bits to start it and to extend it."""
    char = value[pos]
    bits = brute_force_bits(char)
    yield ("brute_force", 0), bits, bits
    if char in _KEY_POSITIONS:
        continues_walk = pos and are_adjacent_keys(value[pos - 1], char)
        yield ("walk", 0), WALK_START_BITS, (
            WALK_STEP_BITS if continues_walk else math.inf
        )
    # A repeat copies the character ``period`` positions earlier.
    for period in range(1, min(pos, MAX_PERIOD) + 1):
        if value[pos - period] == char:
            yield ("repeat", period), REPEAT_START_BITS, REPEAT_STEP_BITS
