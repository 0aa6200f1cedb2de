"""Estimate the guesses needed to crack a password with a pattern-based attack, following zxcvbn (Wheeler, 2016).

Costs are in bits (log2 of the number of guesses), so they are additive across consecutive segments.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Per-segment penalty for guessing the pattern type and length, which discourages over-segmentation.
_SEGMENT_BITS = 2.0
_SHORTEST_PATTERN = 3
LONGEST_WORD = 20
_LONGEST_WALK = 40
_LEET_TO_PLAIN = str.maketrans("013457@$!", "oieastasi")

# US keyboard rows, unshifted and shifted. A leading space offsets a row one key to the right.
_KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEY_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (-1, 0), (-1, 1), (1, 0), (1, -1)}
_SHIFTED_KEYS = frozenset("".join(_SHIFTED_ROWS))

_YEAR = r"(?:19|20)?[0-9]{2}"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:[12][0-9]|3[01]|0?[1-9])"
_DATE_ORDERS = ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR))
_DATE_PATTERN = re.compile(
    "|".join(
        sep.join(order) for order in _DATE_ORDERS for sep in ("", "-", "/", r"\.", "_")
    )
)
_FULL_YEAR_PATTERN = re.compile(r"(?:19|20)[0-9]{2}")
_NUM_YEARS = 200
_REPEAT_PATTERN = re.compile(r"(.{1,16}?)\1+", re.DOTALL)

# Number of characters a brute-force attack tries for each character class.
_ALPHABET_SIZES = {"[0-9]": 10, "[a-z]": 26, "[A-Z]": 26, "[^0-9a-zA-Z]": 33}


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


def find_min_cost_segmentation(
    password: str, word_ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return the cost and segments of the minimum-cost segmentation into patterns and brute-force spans.

    ``word_ranks`` maps each lowercase word to its 1-based rank in the attacker's dictionary. Runs in linear time.
    """
    matches_by_end = defaultdict(list)
    for segment in find_patterns(password, word_ranks):
        matches_by_end[segment.end].append(segment)
    bits_per_char = brute_force_bits(password)

    # Extending a brute-force span adds the same cost for any start, so only the best start so far needs tracking.
    cost, backpointers, best_start = [0.0], [None], 0
    for end in range(1, len(password) + 1):
        if cost[end - 1] < cost[best_start] + (end - 1 - best_start) * bits_per_char:
            best_start = end - 1
        candidates = [
            *matches_by_end[end],
            Segment("brute", best_start, end, (end - best_start) * bits_per_char),
        ]
        best = min(candidates, key=lambda segment: cost[segment.start] + segment.bits)
        cost.append(cost[best.start] + best.bits + _SEGMENT_BITS)
        backpointers.append(best)

    segments, end = [], len(password)
    while end:
        segments.append(backpointers[end])
        end = backpointers[end].start
    return cost[-1], segments[::-1]


def brute_force_bits(password: str) -> float:
    """Return the cost in bits of each character not matched by a pattern."""
    return math.log2(
        sum(
            size
            for char_class, size in _ALPHABET_SIZES.items()
            if re.search(char_class, password)
        )
        or 1
    )


def find_patterns(password: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    for start in range(len(password)):
        yield from _match_dictionary_words(password, start, word_ranks)
        yield from _match_dates(password, start)
        yield from _match_walks(password, start)
    for repeat in _REPEAT_PATTERN.finditer(password):
        unit_bits = find_min_cost_segmentation(repeat[1], word_ranks)[0] - _SEGMENT_BITS
        yield Segment(
            "repeat",
            *repeat.span(),
            unit_bits + math.log2(len(repeat[0]) / len(repeat[1])),
        )


def _match_dictionary_words(
    password: str, start: int, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Match dictionary words, with penalties for capitalisation and each leetspeak substitution."""
    for end in range(
        start + _SHORTEST_PATTERN, min(start + LONGEST_WORD, len(password)) + 1
    ):
        token = password[start:end]
        word = lowercased = token.lower()
        if (
            word in word_ranks
            or (word := lowercased.translate(_LEET_TO_PLAIN)) in word_ranks
        ):
            uppercase_bits = (
                1
                if token.isupper() or token.istitle()
                else sum(map(str.isupper, token))
            )
            leet_bits = sum(
                plain != original for plain, original in zip(word, lowercased)
            )
            yield Segment(
                "word",
                start,
                end,
                math.log2(word_ranks[word]) + uppercase_bits + leet_bits,
            )


def _match_dates(password: str, start: int) -> Iterator[Segment]:
    if not password[start].isdigit():
        return
    if _FULL_YEAR_PATTERN.match(password, start):
        yield Segment("date", start, start + 4, math.log2(_NUM_YEARS))
    for end in range(start + 4, min(start + 10, len(password)) + 1):
        if _DATE_PATTERN.fullmatch(password, start, end):
            yield Segment(
                "date",
                start,
                end,
                math.log2(_NUM_YEARS * 366) + 2 * (not password[start:end].isdigit()),
            )


def _match_walks(password: str, start: int) -> Iterator[Segment]:
    """Match keyboard walks and alphabetical sequences, with penalties for each change of direction or shift state."""
    bits = math.log2(len(_KEY_POSITIONS))
    prev_direction = None
    for end in range(start + 2, min(start + _LONGEST_WALK, len(password)) + 1):
        prev_key, key = password[end - 2 : end]
        if prev_key not in _KEY_POSITIONS or key not in _KEY_POSITIONS:
            return
        direction = (
            _KEY_POSITIONS[key][0] - _KEY_POSITIONS[prev_key][0],
            _KEY_POSITIONS[key][1] - _KEY_POSITIONS[prev_key][1],
        )
        if (
            key.isalpha()
            and ord(key) - ord(prev_key) == 1
            and direction != prev_direction
        ):
            direction = "alphabet"
        elif direction not in _ADJACENT_KEY_OFFSETS:
            return
        bits += math.log2(len(_ADJACENT_KEY_OFFSETS)) * (
            direction != prev_direction
        ) + ((key in _SHIFTED_KEYS) != (prev_key in _SHIFTED_KEYS))
        prev_direction = direction
        if end - start >= _SHORTEST_PATTERN:
            yield Segment("walk", start, end, bits + math.log2(end - start))
