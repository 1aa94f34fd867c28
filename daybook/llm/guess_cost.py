"""Estimate password strength by minimum-cost segmentation into patterns (after Wheeler, 2016).

Costs are log10 guess counts, so the cost of a segmentation is the sum over its segments. Patterns
have a bounded length or are maximal runs, which keeps the search linear in the length of the value.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, groupby
from math import log10

MIN_PATTERN_CHARS = 3
MAX_WORD_CHARS = 20

# The cost of a character not covered by any pattern, and of guessing a pattern's type.
BRUTE_FORCE_COST = 1.0
PATTERN_COST = log10(4)

# Common passwords and placeholder words, most likely first.
COMMON_WORDS = (
    "password secret admin changeme letmein welcome example test your token key api here none null"
    " default dummy sample placeholder redacted required string value pass user login root master"
    " iloveyou monkey dragon football baseball sunshine princess shadow hunter trustno"
).split()

# The rows of a QWERTY keyboard, unshifted and shifted.
KEYBOARD = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)

_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Lowercases ASCII letters and reverses leetspeak substitutions.
_LEET_TABLE = str.maketrans(
    string.ascii_uppercase + "@4310$57", string.ascii_lowercase + "aaeiosst"
)

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DAY_AND_MONTH = f"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})"

# Date formats and the number of guesses each requires.
_DATE_PATTERNS = (
    (re.compile(f"(?=({_YEAR}))"), 200),
    (re.compile(f"(?=({_DAY_AND_MONTH}[-./]?[0-9]{{2}}))"), 36_500),
    (re.compile(f"(?=({_DAY_AND_MONTH}[-./]?{_YEAR}))"), 73_000),
    (re.compile(f"(?=({_YEAR}[-./]?{_MONTH}[-./]?{_DAY}))"), 73_000),
)

_REPEAT = re.compile(rf"(.{{1,{MAX_WORD_CHARS}}}?)\1++", re.DOTALL)

# Start, exclusive end, pattern type and cost.
PatternMatch = tuple[int, int, str, float]


def estimate_guess_cost(
    value: str, ranks: Mapping[str, int]
) -> tuple[float, list[str]]:
    """Return the minimum cost of ``value`` and the pattern types of that segmentation, in order.

    ``ranks`` maps each known lowercase word to its 1-based rank in an attacker's dictionary.
    """
    matches_by_end = defaultdict(list)
    for start, end, kind, cost in find_patterns(value, ranks):
        matches_by_end[end].append((start, kind, cost + PATTERN_COST))
    best = [(0.0, 0, "")]
    for end in range(1, len(value) + 1):
        candidates = [
            (end - 1, "brute_force", BRUTE_FORCE_COST),
            *matches_by_end.get(end, ()),
        ]
        best.append(
            min(
                (best[start][0] + cost, start, kind) for start, kind, cost in candidates
            )
        )
    kinds, end = [], len(value)
    while end:
        _, end, kind = best[end]
        if kind != "brute_force" or kinds[-1:] != [kind]:
            kinds.append(kind)
    return best[-1][0], kinds[::-1]


def find_patterns(value: str, ranks: Mapping[str, int]) -> Iterator[PatternMatch]:
    """Find all dictionary words, dates, repeats and keyboard walks in ``value``."""
    return chain(
        _match_words(value, ranks),
        _match_dates(value),
        _repeats(value, ranks),
        _match_keyboard_walks(value),
    )


def _match_words(value: str, ranks: Mapping[str, int]) -> Iterator[PatternMatch]:
    normalised = value.translate(_LEET_TABLE)
    for start in range(len(value)):
        for end in range(
            start + MIN_PATTERN_CHARS, min(start + MAX_WORD_CHARS, len(value)) + 1
        ):
            if rank := ranks.get(normalised[start:end]):
                token = value[start:end]
                if token.isupper() or token.istitle():
                    token, rank = token.lower(), 2 * rank
                n_substitutions = sum(
                    a != b for a, b in zip(token, normalised[start:end])
                )
                yield start, end, "word", log10(rank << n_substitutions)


def _match_dates(value: str) -> Iterator[PatternMatch]:
    for pattern, guesses in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield *match.span(1), "date", log10(guesses)


def _repeats(value: str, ranks: Mapping[str, int]) -> Iterator[PatternMatch]:
    for match in _REPEAT.finditer(value):
        unit = match[1]
        cost = estimate_guess_cost(unit, ranks)[0] + log10(len(match[0]) / len(unit))
        yield *match.span(), "repeat", cost


def _match_keyboard_walks(value: str) -> Iterator[PatternMatch]:
    """Match runs of adjacent keys. The cost covers the first key, the length and each turn."""
    positions = [_KEY_POSITIONS.get(character) for character in value]
    steps = [
        a and b and (b[0] - a[0], b[1] - a[1]) for a, b in zip(positions, positions[1:])
    ]
    start = 0
    for is_adjacent, run in groupby(steps, _NEIGHBOUR_OFFSETS.__contains__):
        run = list(run)
        if is_adjacent and len(run) + 1 >= MIN_PATTERN_CHARS:
            n_segments = sum(1 for _ in groupby(run))
            cost = log10(len(_KEY_POSITIONS) * len(run)) + n_segments * log10(
                len(_NEIGHBOUR_OFFSETS)
            )
            yield start, start + len(run) + 1, "keyboard", cost
        start += len(run)
