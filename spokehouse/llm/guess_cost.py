"""Estimate password guess counts, following Wheeler, "zxcvbn" (USENIX Security, 2016).

A value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force spans.
Dynamic programming finds the minimum-cost segmentation. Costs are log10 guess counts, so they are
additive across segments. Every pattern has bounded lookahead, so runtime is linear in input length.
"""

import json
import math
import re
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

# Placeholders used instead of real secrets in examples and templates.
PLACEHOLDER_WORDS = """
    password passwd pass secret token key api access auth your my the here example sample test dummy
    change me changeme placeholder redacted hidden none null true false string value insert enter
    default todo required optional
""".split()

# Passwords at the top of published frequency lists, the most common first.
COMMON_PASSWORDS = """
    123456 123456789 qwerty 12345678 111111 abc123 iloveyou admin welcome monkey dragon letmein
    login princess sunshine football baseball master shadow superman batman trustno1 freedom
    whatever hello starwars hunter root guest summer winter spring autumn
""".split()

# US keyboard rows, unshifted and shifted. Leading spaces align the keys in slanted columns.
_KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = (
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
)
_KEY_POSITIONS = {
    key: complex(row, col)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for col, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {1j, -1j, 1, 1 - 1j, -1, -1 + 1j}

# Digits and symbols commonly substituted for letters.
_LEET_SUBSTITUTIONS = str.maketrans("4@310$57!", "aaeiossti")

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:3[01]|[12]\d|0?[1-9])"
_YEAR_SEARCH_SPACE = 100
_DATE_PATTERNS = (
    (re.compile(rf"(?=({_YEAR}))"), _YEAR_SEARCH_SPACE),
    (re.compile(rf"(?=({_YEAR}([-./_]?){_MONTH}\2{_DAY}))"), 365 * _YEAR_SEARCH_SPACE),
    (
        re.compile(rf"(?=({_DAY}([-./_]?){_MONTH}\2(?:{_YEAR}|\d\d)))"),
        365 * _YEAR_SEARCH_SPACE,
    ),
    (
        re.compile(rf"(?=({_MONTH}([-./_]?){_DAY}\2(?:{_YEAR}|\d\d)))"),
        365 * _YEAR_SEARCH_SPACE,
    ),
)
_MAX_PATTERN_LENGTH = 32
_REPEAT_PATTERNS = [
    re.compile(rf"(?s)(.{{1,{_MAX_PATTERN_LENGTH}}}{lazy})\1+") for lazy in ("?", "")
]

_BRUTE_FORCE_COST_PER_CHAR = 1.0
_SEGMENT_PENALTY = 0.3
_WINDOW_SIZE = 1024


class Segment(NamedTuple):
    """A matched span with its pattern type and log10 guess count."""

    kind: str
    start: int
    end: int
    cost: float


class GuessEstimate(NamedTuple):
    """The minimum-cost segmentation of a value and its total log10 guess count."""

    cost: float
    segments: list[Segment]


def load_vocabulary_words(tokenizer_path: str) -> list[str]:
    """Load whole words from a tokenizer that uses an end-of-word suffix, most common first."""
    model = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))["model"]
    match_word = re.compile(
        f"([a-z]{{3,}}){re.escape(model['end_of_word_suffix'])}"
    ).fullmatch
    ranked_tokens = sorted(model["vocab"], key=model["vocab"].get)
    return [match[1] for match in map(match_word, ranked_tokens) if match]


class GuessModel:
    """Guess estimator whose dictionary ranks placeholders, common passwords, then ``words``."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        ranked_words = dict.fromkeys(
            [*PLACEHOLDER_WORDS, *COMMON_PASSWORDS, *map(str.lower, words)]
        )
        prefixes = {
            word[:end]: 0 for word in ranked_words for end in range(1, len(word))
        }
        self._ranks = prefixes | {
            word: rank for rank, word in enumerate(ranked_words, 1)
        }

    def guess(self, value: str) -> GuessEstimate:
        """Estimate the minimum cost to guess ``value``, with a small penalty per segment boundary.

        Long values are processed in fixed-size windows to bound memory usage.
        """
        cost, segments = -_SEGMENT_PENALTY, []
        for offset in range(0, len(value), _WINDOW_SIZE):
            for kind, start, end, segment_cost in self._cheapest_cover(
                value[offset : offset + _WINDOW_SIZE]
            ):
                segments.append(
                    Segment(kind, offset + start, offset + end, segment_cost)
                )
                cost += _SEGMENT_PENALTY + segment_cost
        return GuessEstimate(max(cost, 0.0), segments)

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield all word, repeat, keyboard walk and date matches in ``value``."""
        yield from self._words(value)
        yield from self._repeats(value)
        yield from _find_keyboard_walks(value)
        for pattern, guesses in _DATE_PATTERNS:
            for match in pattern.finditer(value):
                yield Segment("date", *match.span(1), math.log10(guesses))

    def _cheapest_cover(self, value: str) -> list[Segment]:
        segments_by_end: dict[int, list[Segment]] = {}
        for segment in self.patterns(value):
            segments_by_end.setdefault(segment.end, []).append(segment)

        min_costs = [0.0]
        backpointers = []
        brute_force_start = 0

        def total_cost(segment: Segment) -> float:
            return min_costs[segment.start] + _SEGMENT_PENALTY + segment.cost

        for end in range(1, len(value) + 1):
            # Brute force has a constant cost per character, so its optimal start never decreases.
            brute_force = min(
                _brute_force_segment(brute_force_start, end),
                _brute_force_segment(end - 1, end),
                key=total_cost,
            )
            brute_force_start = brute_force.start
            backpointers.append(
                min([brute_force, *segments_by_end.get(end, ())], key=total_cost)
            )
            min_costs.append(total_cost(backpointers[-1]))

        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end - 1])
            end = segments[-1].start
        return segments[::-1]

    def _words(self, value: str) -> Iterator[Segment]:
        lowercased = "".join(char.lower()[0] for char in value)
        for variant in dict.fromkeys(
            [lowercased, lowercased.translate(_LEET_SUBSTITUTIONS)]
        ):
            for start in range(len(value)):
                end = start + 1
                while end <= len(value) and (word := variant[start:end]) in self._ranks:
                    if rank := self._ranks[word]:
                        n_substitutions = sum(
                            a != b for a, b in zip(word, lowercased[start:end])
                        )
                        guesses = (
                            rank
                            * _count_case_variants(value[start:end])
                            * 2**n_substitutions
                        )
                        yield Segment("word", start, end, math.log10(guesses))
                    end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for pattern in _REPEAT_PATTERNS:
            for match in pattern.finditer(value):
                repeat_unit = match[1][: (match[1] * 2).index(match[1], 1)]
                cost = self.guess(repeat_unit).cost + math.log10(
                    len(match[0]) // len(repeat_unit)
                )
                yield Segment("repeat", *match.span(), cost)


def _brute_force_segment(start: int, end: int) -> Segment:
    return Segment(
        "brute_force", start, end, (end - start) * _BRUTE_FORCE_COST_PER_CHAR
    )


def _count_case_variants(word: str) -> int:
    n_uppercase = sum(map(str.isupper, word))
    if not n_uppercase:
        return 1
    return (
        2
        if word.isupper() or word[1:].islower()
        else 2 * math.comb(len(word), n_uppercase)
    )


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys. Each change of direction increases the cost."""
    positions = [_KEY_POSITIONS.get(key, math.nan) for key in value]
    offsets = [curr - prev for prev, curr in zip(positions, positions[1:])]
    for start in range(len(offsets)):
        turns = 0
        for i in range(start, min(start + _MAX_PATTERN_LENGTH, len(offsets))):
            if offsets[i] not in _ADJACENT_KEY_OFFSETS:
                break
            turns += i == start or offsets[i] != offsets[i - 1]
            if i > start:
                guesses = (
                    len(_KEY_POSITIONS)
                    // 2
                    * len(_ADJACENT_KEY_OFFSETS) ** turns
                    * (i - start)
                )
                yield Segment("keyboard_walk", start, i + 2, math.log10(guesses))
