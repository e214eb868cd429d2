"""Estimate password strength as the number of guesses needed by an attacker who knows common patterns.

A value is segmented into words, dates, repeats, keyboard walks, sequences and brute-force spans to minimise the
product of their guess counts (after Wheeler, "zxcvbn: Low-Budget Password Strength Estimation", 2016). Costs are
base-10 logarithms. A bounded number of matches start at each position, so runtime is linear in the input length.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Common passwords and base words, in roughly descending order of frequency.
COMMON_WORDS = """
password admin welcome letmein login secret test root guest user pass default changeme master hello love
iloveyou dragon monkey football baseball soccer hockey sunshine princess shadow superman batman trustno
freedom whatever computer internet server database system access manager office company service support
summer winter spring autumn january february march april may june july august september october november
december monday friday sunday michael jennifer jordan thomas robert daniel andrew charlie jessica ashley
michelle nicole anna maria john david james hunter ranger tiger lion eagle horse dog cat bear apple orange
banana cookie cheese coffee pepper chocolate flower purple yellow silver golden black blue green red star
moon angel magic happy lucky money power super ninja pokemon starwars matrix london paris berlin madrid
passwort hallo geheim bonjour soleil motdepasse hola contrasena amor demo temp prod dev my the new key
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
# Leetspeak characters mapped to the letters they replace.
_LEET_SUBSTITUTIONS = {
    "@": "a",
    "4": "a",
    "3": "e",
    "1": "i",
    "!": "i",
    "0": "o",
    "$": "s",
    "5": "s",
    "7": "t",
}

_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEY_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_STEPS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
_NORMALIZATION_TABLE = str.maketrans(
    {**dict(zip(string.ascii_uppercase, string.ascii_lowercase)), **_LEET_SUBSTITUTIONS}
)
_WORD_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
_WORD_PREFIXES = {
    word[:length] for word in COMMON_WORDS for length in range(1, len(word) + 1)
}

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DAY_AND_MONTH = f"(?:{_DAY}[-./_]?{_MONTH}|{_MONTH}[-./_]?{_DAY})"
_DATE_PATTERNS = (
    (re.compile(_YEAR), 200),
    (re.compile(f"{_DAY_AND_MONTH}[-./_]?[0-9]{{2}}"), 2 * 365 * 100),
    (
        re.compile(f"{_DAY_AND_MONTH}[-./_]?{_YEAR}|{_YEAR}[-./_]?{_DAY_AND_MONTH}"),
        4 * 365 * 200,
    ),
)
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation + " ",
)
_OTHER_ALPHABET_SIZE = 100
_MAX_REPEAT_UNIT_LENGTH = 12
_MIN_SEQUENCE_LENGTH = 3
_MAX_PARTIAL_SEQUENCE_LENGTH = 12

BRUTE_FORCE = "brute_force"
# Per-segment cost of guessing which of the six pattern types comes next.
SEGMENT_COST = math.log10(6)


class Segment(NamedTuple):
    """A span of a value that matches one ``pattern``, with ``cost`` as the log10 of its guess count."""

    pattern: str
    start: int
    end: int
    cost: float


def find_min_cost_segmentation(value: str) -> tuple[float, list[Segment]]:
    """Return the minimum total cost of ``value`` and the segments that achieve it."""
    cost_per_char = character_cost(value)
    min_costs = [0.0] + [math.inf] * len(value)
    backpointers: list[Segment | None] = [None] * (len(value) + 1)

    def update_min_cost(segment: Segment) -> None:
        total_cost = min_costs[segment.start] + SEGMENT_COST + segment.cost
        if total_cost < min_costs[segment.end]:
            min_costs[segment.end], backpointers[segment.end] = total_cost, segment

    # Brute-force cost per character is constant, so the best span start carries over between positions.
    span_start = 0
    for position, segments in enumerate(patterns_by_start(value)):
        if (
            min_costs[position]
            < min_costs[span_start] + (position - span_start) * cost_per_char
        ):
            span_start = position
        update_min_cost(
            Segment(
                BRUTE_FORCE,
                span_start,
                position + 1,
                (position + 1 - span_start) * cost_per_char,
            )
        )
        for segment in segments:
            update_min_cost(segment)

    best_segments, end = [], len(value)
    while end:
        best_segments.append(backpointers[end])
        end = backpointers[end].start
    return min_costs[-1], best_segments[::-1]


def character_cost(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes present in ``value``."""
    chars = set(value)
    alphabet_size = sum(
        len(alphabet) for alphabet in _ALPHABETS if not chars.isdisjoint(alphabet)
    )
    return math.log10(
        max(
            1,
            alphabet_size + _OTHER_ALPHABET_SIZE * bool(chars.difference(*_ALPHABETS)),
        )
    )


def patterns_by_start(value: str) -> Iterator[list[Segment]]:
    """Yield the list of pattern matches starting at each position of ``value``."""
    normalized = value.translate(_NORMALIZATION_TABLE)
    cost_per_char = character_cost(value)
    matchers = (
        _SequenceMatcher(
            "keyboard_walk",
            value,
            _key_step,
            len(_KEY_POSITIONS),
            len(_ADJACENT_KEY_STEPS),
        ),
        _SequenceMatcher(
            "sequence",
            value,
            _alphabet_step,
            len(string.ascii_letters + string.digits),
            2,
        ),
    )
    repeat_ends = [0] * (_MAX_REPEAT_UNIT_LENGTH + 1)
    for start, char in enumerate(value):
        segments = [
            *_words(value, normalized, start),
            *(segment for matcher in matchers for segment in matcher.at(start)),
        ]
        if char.isdigit():
            date_matches = (
                (pattern.match(value, start), guesses)
                for pattern, guesses in _DATE_PATTERNS
            )
            segments += [
                Segment("date", *match.span(), math.log10(guesses))
                for match, guesses in date_matches
                if match
            ]
        for unit_length in range(1, _MAX_REPEAT_UNIT_LENGTH + 1):
            end = max(repeat_ends[unit_length], start + unit_length)
            while end < len(value) and value[end] == value[end - unit_length]:
                end += 1
            repeat_ends[unit_length], num_repeats = end, (end - start) // unit_length
            if num_repeats > 1:
                unit_cost = min(
                    [
                        unit_length * cost_per_char,
                        *(
                            match.cost
                            for match in segments
                            if match.end == start + unit_length
                        ),
                    ]
                )
                segments.append(
                    Segment(
                        "repeat",
                        start,
                        start + num_repeats * unit_length,
                        unit_cost + math.log10(num_repeats),
                    )
                )
        yield segments


def _words(value: str, normalized: str, start: int) -> Iterator[Segment]:
    """Yield dictionary matches. Guesses are the word's rank, doubled once if all caps, else per altered character."""
    end = start + 1
    while end <= len(value) and (word := normalized[start:end]) in _WORD_PREFIXES:
        if word in _WORD_RANKS:
            original = value[start:end]
            num_changes = (
                1
                if original == word.upper()
                else sum(a != b for a, b in zip(original, word))
            )
            yield Segment(
                "word", start, end, math.log10(_WORD_RANKS[word] * 2**num_changes)
            )
        end += 1


class _SequenceMatcher:
    """Matches runs in which each character is one step from the previous one. Each direction change adds cost."""

    def __init__(
        self,
        pattern: str,
        value: str,
        step_func: Callable,
        num_start_chars: int,
        num_directions: int,
    ) -> None:
        self._pattern = pattern
        self._first_choices = num_start_chars
        self._directions = num_directions
        steps = [*map(step_func, value, value[1:]), None, None]
        self._ends = [len(value)] * (len(value) + 1)
        self._turns_after = [0] * (len(value) + 1)
        for i in reversed(range(len(value))):
            self._ends[i] = i + 1 if steps[i] is None else self._ends[i + 1]
            self._turns_after[i] = self._turns_after[i + 1] + (steps[i] != steps[i + 1])

    def at(self, start: int) -> Iterator[Segment]:
        """Yield the longest match at ``start`` and its prefixes up to ``_MAX_PARTIAL_SEQUENCE_LENGTH``."""
        run_end = self._ends[start]
        if run_end - start >= _MIN_SEQUENCE_LENGTH:
            for end in (
                *range(
                    start + _MIN_SEQUENCE_LENGTH,
                    min(run_end, start + _MAX_PARTIAL_SEQUENCE_LENGTH + 1),
                ),
                run_end,
            ):
                num_straight_runs = (
                    1 + self._turns_after[start] - self._turns_after[end - 2]
                )
                cost_per_run = math.log10(
                    self._directions * (end - start) / num_straight_runs
                )
                yield Segment(
                    self._pattern,
                    start,
                    end,
                    math.log10(self._first_choices) + num_straight_runs * cost_per_run,
                )


def _key_step(a: str, b: str) -> tuple[int, int] | None:
    if a not in _KEY_POSITIONS or b not in _KEY_POSITIONS:
        return None
    step = (
        _KEY_POSITIONS[b][0] - _KEY_POSITIONS[a][0],
        _KEY_POSITIONS[b][1] - _KEY_POSITIONS[a][1],
    )
    return step if step in _ADJACENT_KEY_STEPS else None


def _alphabet_step(a: str, b: str) -> int | None:
    step = ord(b) - ord(a)
    return step if abs(step) == 1 and (a + b).isalnum() else None
