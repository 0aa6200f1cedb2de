"""Match lexicon terms in possibly obfuscated text with a single Aho-Corasick automaton.

Texts and terms are normalised the same way: lowercased, stripped of invisible characters, and with look-alike letters,
digits and symbols replaced. A term matches whole words, or a word prefix if it ends in ``*``. Unaccented terms
are accent-insensitive, while accented terms require their accents, since those distinguish words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa

from ticketrail.llm.arrays import RaggedArray
from ticketrail.llm.texts import (
    DROPPED_CODE_POINT,
    SPACE,
    CharacterMap,
    to_code_points,
    to_strings,
)

# Map homoglyphs to the Latin letters they imitate. "1" can represent both "i" and "l",
# so all three normalise to the same letter.
_CYRILLIC = dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw"))
_GREEK = dict(zip("αβεζηικμνορτυχ", "abeznikmvoptux"))
_LATIN = dict(zip("løıłɑɡ", "ioiiag"))
_DIGITS = dict(zip("01345789", "oieastbg"))
_HOMOGLYPHS = _CYRILLIC | _GREEK | _LATIN | _DIGITS
# These are treated as letters only inside a word; elsewhere they are punctuation.
_SYMBOLS = dict(zip("!$@|", "isai"))

_TEXT_SEPARATOR = " \n "


def _normalize_character(character: str) -> int:
    if unicodedata.category(character) in ("Mn", "Cf"):
        return DROPPED_CODE_POINT
    normalized = unicodedata.normalize("NFKC", character)[0].lower()[0]
    is_word_char = (
        unicodedata.category(normalized)[0] in "LMN" or normalized in _SYMBOLS
    )
    return ord(_HOMOGLYPHS.get(normalized, normalized)) if is_word_char else SPACE


def _strip_accents(character: str) -> int:
    base, *accents = unicodedata.normalize("NFD", character)
    return ord(
        _HOMOGLYPHS.get(base, base)
        if all(map(unicodedata.combining, accents))
        else character
    )


_NORMALIZE_CHARS = CharacterMap(_normalize_character)
_STRIP_ACCENTS = CharacterMap(_strip_accents)
_SYMBOLS_TO_LETTERS = CharacterMap(
    lambda character: ord(_SYMBOLS.get(character, character))
)


def normalize_texts(texts: pa.Array) -> RaggedArray:
    """Return the code points of the normalised texts, with single spaces between words."""
    normalized = _NORMALIZE_CHARS(to_code_points(texts))
    normalized = normalized.without(normalized.values == DROPPED_CODE_POINT)
    code_points = _SYMBOLS_TO_LETTERS(normalized).values
    has_previous = ~normalized.firsts()
    is_symbol = code_points != normalized.values
    is_letter = (code_points != SPACE) & ~is_symbol
    follows_letter = np.roll(is_letter, 1) & has_previous
    precedes_letter = np.roll(is_letter & has_previous, -1)
    # "$" also counts as a letter at the start of a word, whereas a leading "@" is more likely a mention.
    code_points[
        is_symbol
        & ~(precedes_letter & (follows_letter | (normalized.values == ord("$"))))
    ] = SPACE
    is_space = code_points == SPACE
    return normalized.holding(code_points).without(
        is_space & (np.roll(is_space, 1) | ~has_previous)
    )


class TermMatcher:
    """Matches terms, except where they occur inside one of the exception phrases."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()) -> None:
        self._term_count = len(terms)
        self._patterns = build_term_patterns([*terms, *exceptions])
        self._is_ascii = all(map(str.isascii, self._patterns))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(self._patterns):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def find(
        self, normalized: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's text index, term index and offset. Matches starting at the same word share an offset."""
        variants = (
            [_STRIP_ACCENTS(normalized)]
            if self._is_ascii
            else [_STRIP_ACCENTS(normalized), normalized]
        )
        haystacks = (
            _TEXT_SEPARATOR.join(["", *to_strings(texts), ""])
            for texts in variants
            if self._patterns
        )
        matches = {
            match for haystack in haystacks for match in self._automaton.iter(haystack)
        }
        ends, pattern_ids = np.array(list(matches), np.int64).reshape(-1, 2).T
        starts = (
            ends
            + 1
            - np.array([len(pattern) for pattern in self._patterns], np.int64)[
                pattern_ids
            ]
        )

        is_term = pattern_ids < self._term_count
        order = np.lexsort((is_term, starts))
        max_exception_end = np.maximum.accumulate(np.where(is_term, -1, ends)[order])
        valid_indices = order[is_term[order] & (ends[order] > max_exception_end)]
        text_ends = np.cumsum(normalized.lengths + len(_TEXT_SEPARATOR))
        return (
            np.searchsorted(text_ends, starts[valid_indices]),
            pattern_ids[valid_indices],
            starts[valid_indices],
        )


def build_term_patterns(terms: Sequence[str]) -> list[str]:
    """Build the pattern that matches each term in normalised text."""
    normalized = [
        text.strip()
        for text in to_strings(normalize_texts(pa.array(terms, pa.string())))
    ]
    if not all(normalized):
        raise ValueError("every term needs a letter or a digit")
    return [
        f" {text}" if term.endswith("*") else f" {text} "
        for term, text in zip(terms, normalized)
    ]
