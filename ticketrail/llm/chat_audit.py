"""Round-trip validation of formatted conversations: decode their tokens to detect data loss or incorrect masks."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from ticketrail.llm.chat_format import parse_turns, unescape

_PARSED_SCHEMA = "n_turns LONG, turns STRING, loss STRING, formatted_chars LONG"
_DIGESTS_SCHEMA = "conv_id LONG, n_turns LONG, turns_sha256 STRING, loss_chars LONG, loss_sha256 STRING, formatted_chars LONG"
_COUNTS = ("n_turns", "loss_chars", "formatted_chars")
_TEXTS = ("turns", "loss")
_ROWS_PER_BATCH = 10_000


def compute_chat_digests(pieces_df: DataFrame, tokenizer: Encoding) -> DataFrame:
    """Return one digest row per conversation in ``format_chats`` output, using only its token ids and loss mask.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the mask. Unsplit conversations are hashed before the
    shuffle; only split conversations have their text shuffled and then hashed incrementally in piece order.
    """

    def decode_tokens(ids: pa.Array) -> str:
        return tokenizer.decode(ids.to_numpy().tolist(), errors="strict")

    def parse_batch(token_ids: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for ids, mask in zip(token_ids, masks):
            text = decode_tokens(ids.values)
            loss_text = unescape(decode_tokens(ids.values.filter(mask.values)))
            turns = parse_turns(text)
            turns_text = "".join(f"{role}\n{content}\n" for role, content in turns)
            rows.append(
                {
                    "n_turns": len(turns),
                    "turns": turns_text,
                    "loss": loss_text,
                    "formatted_chars": len(text),
                }
            )
        return pa.array(rows)

    parsed_df = pieces_df.select(
        "*",
        F.inline(
            F.array(F.arrow_udf(parse_batch, _PARSED_SCHEMA)("token_ids", "loss_mask"))
        ),
    )
    hashed_df = parsed_df.select(
        "conv_id",
        "piece",
        "is_whole",
        "n_turns",
        "formatted_chars",
        F.length("loss").alias("loss_chars"),
        *(
            F.when(F.col("is_whole"), F.sha2(name, 256))
            .otherwise(F.col(name))
            .alias(name)
            for name in _TEXTS
        ),
    )
    return (
        hashed_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .mapInArrow(_digest_batches, _DIGESTS_SCHEMA)
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(pieces, key=lambda piece: piece["conv_id"])
    )
    for rows in batched(digests, _ROWS_PER_BATCH):
        conv_ids, *other_cols = zip(*rows)
        yield pa.record_batch(
            [pa.array(conv_ids, pa.int64()), *map(pa.array, other_cols)],
            _DIGESTS_SCHEMA.split()[::2],
        )


def _digest_conversation(conv_id: int | None, pieces: Iterator[dict]) -> tuple:
    counts, hashers = dict.fromkeys(_COUNTS, 0), {name: sha256() for name in _TEXTS}
    for piece in pieces:
        counts = {name: total + piece[name] for name, total in counts.items()}
        for name, hasher in hashers.items():
            hasher.update(piece[name].encode())
    turns_hash, loss_hash = (
        piece[name] if piece["is_whole"] else hasher.hexdigest()
        for name, hasher in hashers.items()
    )
    return (
        conv_id,
        counts["n_turns"],
        turns_hash,
        counts["loss_chars"],
        loss_hash,
        counts["formatted_chars"],
    )
