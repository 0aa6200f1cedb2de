"""Byte-level BPE encoding and decoding, with the same ids as the tiktoken library.

The encoder uses a two-tier lookup. A minimal perfect hash resolves pre-tokens that are in the vocabulary. The
rest are merged using a heap over a linked list of their bytes. Neither encoding nor decoding needs a shuffle.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.arrays import RaggedArray, slice_by_budget
from ticketrail.llm.frames import with_struct_fields
from ticketrail.llm.perfect_hash import PerfectHash
from ticketrail.llm.texts import SPACE, CharacterMap, to_code_points, apply_text_udf

# The pre-tokenization regex and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_BLANK, _LETTER, _NUMBER, _OTHER = range(4)
_MAX_CACHE_ENTRIES = 400_000
_IDS_PER_BATCH = 2**19
_ROUND_TRIP_SCHEMA = "token_ids ARRAY<INT>, ids_sha256 STRING, decoded_sha256 STRING"


def _classify_char(character: str) -> int:
    """Classify a character as whitespace, letter, number or other.

    Arrow's Unicode tables are as recent as tiktoken's. Python's are older and treat four extra characters as
    whitespace.
    """
    if character.isspace() and character not in "\x1c\x1d\x1e\x1f":
        return _BLANK
    if pc.utf8_is_alpha(character).as_py():
        return _LETTER
    return _NUMBER if pc.utf8_is_numeric(character).as_py() else _OTHER


_CHAR_CLASSES = CharacterMap(_classify_char)


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from tokens to merge ranks, which also serve as token ids."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if (
            len(set(self.ranks.values())) < len(self.ranks)
            or min(self.ranks.values()) < 0
        ):
            raise ValueError("ranks must be different numbers from 0")

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Encode the full text of each row into ``ids_col``, replacing any existing column of that name.

    Null and empty strings produce no ids. Special tokens are treated as ordinary text. Rows are encoded
    independently, and other columns pass through.
    """
    ids = apply_text_udf(_Encoder.of(vocabulary).encode, "array<int>", F.col(text_col))
    return with_struct_fields(df, F.struct(ids.alias(ids_col)))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Decode token ids into ``bytes_col``, replacing any existing column of that name.

    The result is binary because a slice of ids may end inside a multi-byte character. It is null if the array
    is null or contains a null or out-of-vocabulary id.
    """
    decoder = _Decoder.of(vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            decoder.decode(ids[chunk])
            for ids in batches
            for chunk in slice_by_budget(_token_counts(ids), _IDS_PER_BATCH)
        )

    decoded = F.arrow_udf(decode_batches, "binary")(F.col(ids_col))
    return with_struct_fields(df, F.struct(decoded.alias(bytes_col)))


def round_trip(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding ``token_ids``, ``ids_sha256`` and ``decoded_sha256``.

    The ids are hashed as little-endian unsigned 32-bit integers to match the token shard format.
    """
    encoder = _Encoder.of(vocabulary)
    decoder = _Decoder.of(vocabulary)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        rows = RaggedArray.of_lists(ids)
        binary_columns = rows.holding(
            rows.values.astype("<u4")
        ).to_binary(), decoder.decode(ids)
        digests = (
            [sha256(value).hexdigest() for value in column.to_pylist()]
            for column in binary_columns
        )
        return pa.StructArray.from_arrays(
            [ids, *digests], _ROUND_TRIP_SCHEMA.split()[::2]
        )

    return with_struct_fields(
        df, apply_text_udf(round_trip_batch, _ROUND_TRIP_SCHEMA, F.col(text_col))
    )


def pre_token_starts(texts: RaggedArray) -> np.ndarray:
    """Return a mask of the code points that start a ``SPLIT_PATTERN`` match. Much faster than running the regex."""
    code_points = texts.values
    char_classes = _CHAR_CLASSES(texts).values
    is_text_start = texts.firsts()
    is_start = is_text_start.copy()
    is_start[1:] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. A plain space prefixes the next pre-token.
    is_whitespace = char_classes == _BLANK
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
    is_start[:-1] |= is_last_whitespace
    is_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == SPACE))

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    remaining_chars = (
        texts.offsets[np.searchsorted(texts.offsets, apostrophes, "right")]
        - apostrophes
        - 1
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_chars >= len(suffix)]
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        match_ends = matches + len(suffix) + 1
        is_start[matches + 1], is_start[match_ends[match_ends < len(code_points)]] = (
            False,
            True,
        )
    return is_start


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges in O(n log n), lowest rank first and leftmost on ties, and return the token ids."""
    size, get_rank = len(piece), ranks.get
    # Linked list of segments indexed by start offset. A segment merged into its predecessor has next_start 0.
    next_start = list(range(1, size + 2))
    previous_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if not middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], previous_start[end] = end, 0, start
        if start and (rank := get_rank(piece[previous_start[start] : end])) is not None:
            heappush(heap, (rank, previous_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


@dataclass(frozen=True)
class _Encoder:
    ranks: dict[bytes, int]
    whole_tokens: PerfectHash
    ids: np.ndarray
    # Per-task cache of merge results, stored as packed token ids.
    remembered: dict[bytes, bytes] = field(default_factory=dict)

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> _Encoder:
        tokens = RaggedArray.of_bytes(pa.array(list(vocabulary.ranks), pa.binary()))
        return cls(
            vocabulary.ranks,
            PerfectHash.of(tokens),
            np.fromiter(vocabulary.ranks.values(), np.int32),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        text_bytes = RaggedArray.of_bytes(texts)
        character_starts = np.flatnonzero((text_bytes.values & 0xC0) != 0x80)
        starts = character_starts[pre_token_starts(to_code_points(texts))]
        pieces, piece_indices = RaggedArray(
            text_bytes.values, np.append(starts, len(text_bytes.values))
        ).distinct()

        vocab_indices = self.whole_tokens.find(pieces)
        hits = np.flatnonzero(vocab_indices >= 0)
        misses = np.flatnonzero(vocab_indices < 0)
        merged = self._merged(pieces.take(misses).to_binary().to_pylist())
        encodings = RaggedArray(
            np.concatenate([self.ids[vocab_indices[hits]], merged.values]),
            np.concatenate([np.arange(len(hits)), merged.offsets + len(hits)]),
        )
        ids = encodings.take(np.argsort(np.concatenate([hits, misses]))[piece_indices])
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(starts, text_bytes.offsets)]
        ).to_lists()

    def _merged(self, pieces: list[bytes]) -> RaggedArray:
        cache = self.remembered
        if len(cache) > _MAX_CACHE_ENTRIES:
            cache.clear()
        for piece in pieces:
            if piece not in cache:
                cache[piece] = array("i", merge_bytes(piece, self.ranks)).tobytes()
        return RaggedArray.of_bytes(
            pa.array([cache[piece] for piece in pieces], pa.binary()), np.int32
        )


@dataclass(frozen=True)
class _Decoder:
    """Token lookup table indexed by id. Unused ids are empty, and out-of-range ids map to a final empty entry."""

    tokens: pa.Array

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> _Decoder:
        tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
        return cls(
            pa.array(
                [
                    tokens_by_rank.get(rank, b"")
                    for rank in range(max(tokens_by_rank) + 2)
                ]
            )
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self.tokens) - 1
        rows = RaggedArray.of_lengths(
            np.where(flat_ids < 0, unk_id, flat_ids.clip(max=unk_id)),
            _token_counts(ids),
        )
        token_bytes = RaggedArray.of_bytes(self.tokens.take(rows.values))
        is_valid = ids.is_valid().to_numpy(zero_copy_only=False) & (
            rows.holding(token_bytes.lengths == 0).sums() == 0
        )
        texts = RaggedArray(
            token_bytes.values, token_bytes.offsets[rows.offsets]
        ).to_binary()
        return texts.take(pa.array(np.arange(len(ids)), mask=~is_valid))


def _token_counts(ids: pa.Array) -> np.ndarray:
    return ids.value_lengths().fill_null(0).to_numpy()
