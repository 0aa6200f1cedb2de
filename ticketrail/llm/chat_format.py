"""Chat formatting for fine-tuning, with a loss mask that selects the tokens of assistant messages.

Each conversation is rendered in full and encoded once, with offsets. The mask is built by intersecting the
sorted turn spans with the sorted token spans using binary search. Every marker is a special token, so no
token crosses a message boundary.

    <s>[SYS]system text[/SYS][INST]user text[/INST][REPLY]assistant text</s>[ROLE]tool[TEXT]its text[/ROLE]

Message text is escaped by doubling backslashes and inserting a backslash after the first character of any marker.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from ticketrail.llm.arrays import RaggedArray, concat_ranges
from ticketrail.llm.byte_bpe import SPLIT_PATTERN, Vocabulary
from ticketrail.llm.frames import checkpoint_and_release, get_shuffle_partitions
from ticketrail.llm.texts import sanitize_text
from ticketrail.operators.balance import lookup

BEGIN, END_OF_TEXT = "<s>", "<|endoftext|>"
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For any other role, the role name is written between the first two markers.
OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
MARKERS = (
    BEGIN,
    *(marker for pair in TURN_MARKERS.values() for marker in pair),
    *OTHER_ROLE_MARKERS,
)
TRAINED_ROLE = "assistant"

_MARKER_PATTERN = re.compile("(" + "|".join(map(re.escape, MARKERS)) + ")")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in TURN_MARKERS.items()}
# The split pattern alone would overflow the regex engine's stack on very long whitespace runs.
_LONG_WHITESPACE_PATTERN = r"\s{256}"
_BYTES_PER_BATCH = 2**20
_MARKER_BYTES = 16
_PIECES_SCHEMA = "conv_id LONG, piece LONG, is_whole BOOLEAN, text STRING, token_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"


def build_chat_tokenizer(vocabulary: Vocabulary) -> Encoding:
    """Build a tokenizer from the vocabulary, adding end-of-text and then the chat markers as special tokens."""
    special_tokens = dict(
        zip((END_OF_TEXT, *MARKERS), count(max(vocabulary.ranks.values()) + 1))
    )
    pattern = f"{_LONG_WHITESPACE_PATTERN}|{SPLIT_PATTERN}"
    return Encoding(
        "chat",
        pat_str=pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens=special_tokens,
    )


def format_chats(
    turns_df: DataFrame, tokenizer: Encoding, piece_bytes: int = 2**20
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``, ``text``) into ``text``, ``token_ids`` and ``loss_mask``.

    A conversation of up to about ``piece_bytes`` produces one row, marked ``is_whole``. A longer one is split at
    turn boundaries and distributed across tasks. Concatenating its rows in ``piece`` order gives the unsplit result.

    Turns are ordered by number with nulls last, then by role and text; duplicate rows are kept. A null text or
    role is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    special_tokens = sorted(tokenizer.special_tokens_set)
    if not set(MARKERS) <= set(special_tokens):
        raise ValueError("the tokenizer lacks the markers; make it with chat_tokenizer")
    cleaned_df = turns_df.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        *(sanitize_text(F.col(name)).alias(name) for name in ("role", "text")),
    )
    sorted_df = (
        _with_sections(cleaned_df, piece_bytes)
        .repartition(get_shuffle_partitions(turns_df), "conversation", "section")
        .sortWithinPartitions(
            "conversation", "section", F.asc_nulls_last("turn"), "role", "text"
        )
    )
    role_header = F.concat(
        F.lit(OTHER_ROLE_MARKERS[0]),
        _escape_markers(F.col("role"), special_tokens),
        F.lit(OTHER_ROLE_MARKERS[1]),
    )
    rendered_df = sorted_df.select(
        "conversation.conv_id",
        "section",
        _role_marker(0, role_header).cast("binary").alias("opening"),
        _escape_markers(F.col("text"), special_tokens).cast("binary").alias("body"),
        _role_marker(1, F.lit(OTHER_ROLE_MARKERS[2])).cast("binary").alias("closing"),
        (F.col("role") == TRAINED_ROLE).alias("is_trained"),
    )
    return rendered_df.mapInArrow(
        lambda batches: _encode_pieces(_iter_pieces(batches, piece_bytes), tokenizer),
        _PIECES_SCHEMA,
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation, or a piece of one, into (role, unescaped text) pairs."""
    parts = _MARKER_PATTERN.split(text)
    turns, custom_role = [], ""
    for marker, content in zip(parts[1::2], map(unescape, parts[2::2])):
        if marker == OTHER_ROLE_MARKERS[0]:
            custom_role = content
        elif marker == OTHER_ROLE_MARKERS[1] or marker in _ROLE_BY_MARKER:
            turns.append((_ROLE_BY_MARKER.get(marker, custom_role), content))
    return turns


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _escape_markers(text: Column, special_tokens: Iterable[str]) -> Column:
    first_char_patterns = (
        rf"\Q{token[0]}\E(?=\Q{token[1:]}\E)" for token in special_tokens
    )
    return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")


def _role_marker(marker_index: int, default: Column) -> Column:
    role_cases = (
        F.when(F.col("role") == role, markers[marker_index])
        for role, markers in TURN_MARKERS.items()
    )
    return F.coalesce(*role_cases, default)


def _with_sections(df: DataFrame, piece_bytes: int) -> DataFrame:
    """Add ``section``, a zero-based range bucket of turn numbers; null if the conversation fits in one piece."""
    total_bytes = F.sum(F.octet_length("role") + F.octet_length("text") + _MARKER_BYTES)
    stats_df = df.groupBy("conversation").agg(
        F.ceil(total_bytes / piece_bytes).alias("sections"),
        F.min("turn").cast("double").alias("first"),
        F.max("turn").cast("double").alias("last"),
    )
    joined_df = lookup(
        df,
        checkpoint_and_release(stats_df.filter(F.col("sections") > 1)),
        ["conversation"],
    )
    relative_pos = (F.col("turn") - F.col("first")) / (
        F.col("last") - F.col("first") + 1
    )
    null_turn_pos = F.col("first").isNotNull().cast("double")
    return joined_df.withColumn(
        "section", F.floor(F.coalesce(relative_pos, null_turn_pos) * F.col("sections"))
    )


def _iter_pieces(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[tuple]:
    """Yield each piece's ``conv_id``, ``piece``, ``is_whole``, UTF-8 text and the byte spans included in the loss."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (conv_id, section), turns in groupby(rows, key=lambda row: row[:2]):
        is_whole = section is None
        piece_ids = count((section or 0) << 32)
        text = bytearray(b"" if section else BEGIN.encode())
        spans = []
        for *_, opening, body, closing, is_trained in turns:
            if not is_whole and len(text) > max(piece_bytes, len(BEGIN)):
                yield conv_id, next(piece_ids), is_whole, text, spans
                text, spans = bytearray(), []
            if is_trained:
                spans.append(
                    (len(text) + len(opening), len(text) + len(opening) + len(body))
                )
            text += opening + body + closing
        yield conv_id, next(piece_ids), is_whole, text, spans


def _encode_pieces(
    pieces: Iterator[tuple], tokenizer: Encoding
) -> Iterator[pa.RecordBatch]:
    token_lengths = np.array(
        list(map(len, tokenizer.decode_tokens_bytes(range(tokenizer.n_vocab))))
    )
    rows, batch_bytes = [], 0
    for *key, text, spans in pieces:
        ids = tokenizer.encode_to_numpy(text.decode(), allowed_special="all").view(
            np.int32
        )
        offsets = np.concatenate([[0], np.cumsum(token_lengths[ids])])
        rows.append((*key, text.decode(), ids, loss_mask(offsets, spans)))
        batch_bytes += len(text)
        if batch_bytes >= _BYTES_PER_BATCH:
            yield _to_record_batch(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    conv_ids, *scalar_cols, ids, masks = zip(*rows)
    list_cols = (
        RaggedArray.of_lengths(np.concatenate(arrays), list(map(len, ids))).to_lists()
        for arrays in (ids, masks)
    )
    return pa.record_batch(
        [pa.array(conv_ids, pa.int64()), *map(pa.array, scalar_cols), *list_cols],
        _PIECES_SCHEMA.split()[::2],
    )


def loss_mask(
    token_offsets: np.ndarray, loss_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of the tokens that overlap ``loss_spans``. Each token spans from its offset to the next."""
    starts, ends = np.array(loss_spans, np.int64).reshape(-1, 2).T
    start_idx = np.searchsorted(token_offsets[1:], starts, "right")
    end_idx = np.searchsorted(token_offsets[:-1], ends)
    mask = np.zeros(len(token_offsets) - 1, bool)
    mask[concat_ranges(start_idx, end_idx - start_idx)] = True
    return mask
