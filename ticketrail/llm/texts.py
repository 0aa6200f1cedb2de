"""Convert batches of text to code points and word tokens in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketrail.llm.arrays import RaggedArray, slice_by_budget

# Intermediate arrays use tens of bytes of memory per byte of text.
CHUNK_BYTES = 2**20
_ROW_BYTES = 64

SPACE = ord(" ")
# Sentinel for characters to remove during normalization. It is outside the Unicode range.
DROPPED_CODE_POINT = 0x110000


class CharacterMap:
    """Maps characters to integers, caching the mapping function's result for each distinct character."""

    def __init__(self, map_char: Callable[[str], int]) -> None:
        self._rule = map_char
        self._known: np.ndarray | None = None

    def __reduce__(self) -> tuple:
        return CharacterMap, (self._rule,)

    def __call__(self, texts: RaggedArray) -> RaggedArray:
        if self._known is None:
            self._known = np.full(DROPPED_CODE_POINT, -1, np.int32)
        mapped = self._known.take(texts.values)
        if mapped.min(initial=0) < 0:
            uncached = np.flatnonzero(np.bincount(texts.values[mapped < 0]))
            self._known[uncached] = [
                self._rule(chr(code_point)) for code_point in uncached
            ]
            mapped = self._known.take(texts.values)
        return texts.holding(mapped)


@dataclass(frozen=True)
class TokenizedTexts:
    """Token ids per text (``numbers``), the vocabulary (``spellings``) and each token's offset in its text."""

    numbers: RaggedArray
    spellings: RaggedArray
    starts: np.ndarray


class LazyStrings(Sequence[str]):
    """A string column decoded on access, to avoid holding a second copy in memory."""

    def __init__(self, texts: pa.Array) -> None:
        encoded = RaggedArray.of_bytes(texts)
        self._bytes = memoryview(encoded.values)
        self._offsets = memoryview(encoded.offsets)

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def __getitem__(self, row: int) -> str:
        return str(self._bytes[self._offsets[row] : self._offsets[row + 1]], "utf-8")


def sanitize_text(text: Column) -> Column:
    """Make text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` each. Texts are never split; an oversized one gets its own chunk."""
    return slice_by_budget(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to each chunk as an Arrow UDF. It never receives nulls and must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[chunk])
            for texts in batches
            for chunk in chunks(texts, chunk_bytes)
        )

    return F.arrow_udf(process_batches, result_type)(sanitize_text(text))


def to_code_points(texts: pa.Array) -> RaggedArray:
    strings = texts.to_pylist()
    return RaggedArray.of_lengths(
        np.frombuffer("".join(strings).encode("utf-32-le"), np.int32),
        list(map(len, strings)),
    )


def to_strings(texts: RaggedArray) -> list[str]:
    """Decode code points to strings; the inverse of ``to_code_points``."""
    decoded = texts.values.tobytes().decode("utf-32-le")
    offsets = texts.offsets.tolist()
    return [decoded[start:end] for start, end in zip(offsets, offsets[1:])]


def lower_case(char: str) -> int:
    return ord(char.lower()[0])


def split_words(texts: RaggedArray) -> TokenizedTexts:
    """Tokenize normalized texts by splitting on spaces."""
    in_word = texts.values != SPACE
    is_boundary = np.append(texts.firsts(), True)
    is_boundary[1:-1] |= in_word[1:] != in_word[:-1]
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    vocabulary, token_ids = RaggedArray.of_lengths(
        texts.values.compress(in_word), ends - starts
    ).distinct()
    token_ids = RaggedArray(token_ids, np.searchsorted(starts, texts.offsets))
    return TokenizedTexts(
        token_ids, vocabulary, starts - np.repeat(texts.starts, token_ids.lengths)
    )
