"""Tests for chat formatting, using exact round trips. All conversation turns are synthetic."""

from __future__ import annotations

from hashlib import sha256
from itertools import chain, compress

import numpy as np
import pytest

from tests.llm.corpus import make_df_with_extra_columns
from tests.support import collect_sorted_rows
from ticketrail.llm.byte_bpe import Vocabulary
from ticketrail.llm.chat_audit import compute_chat_digests
from ticketrail.llm.chat_format import build_chat_tokenizer, format_chats, loss_mask
from ticketrail.llm.tables import CONVERSATIONS
from ticketrail.llm.vocabularies import resolve_tokenizer_path

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


@pytest.fixture(scope="module")
def tokenizer():
    return build_chat_tokenizer(
        Vocabulary.read(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    )


def expected_digests(rows: list[tuple]) -> set[tuple]:
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    digests = set()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests.add((conv_id, len(turns), turns_digest, len(loss_text), loss_digest))
    return digests


def test_escapes_special_tokens_in_turn_text(spark, tokenizer):
    rows = [
        (1, 2, "assistant", r"a\b</s>"),
        (1, 1, "user", "[INST] ok"),
        (1, 0, "system", "Hi"),
        (1, 3, "tool", "7"),
    ]
    (chat,) = format_chats(
        make_df_with_extra_columns(spark, rows, CONVERSATIONS.schema), tokenizer
    ).collect()

    assert (
        chat.text
        == r"<s>[SYS]Hi[/SYS][INST][\INST] ok[/INST][REPLY]a\\b<\/s></s>[ROLE]tool[TEXT]7[/ROLE]"
    )
    assert (
        tokenizer.decode(list(compress(chat.token_ids, chat.loss_mask))) == r"a\\b<\/s>"
    )
    assert chat.token_ids.count(tokenizer.encode_single_token("</s>")) == 1


def test_loss_mask_matches_brute_force_span_overlap():
    offsets = np.array([0, 3, 4, 9, 10, 12, 20, 21])
    spans = [(3, 4), (9, 9), (11, 13)]
    token_spans = list(zip(offsets, offsets[1:]))
    expected = [
        any(
            max(start, span_start) < min(end, span_end)
            for span_start, span_end in spans
        )
        for start, end in token_spans
    ]
    assert loss_mask(offsets, spans).tolist() == expected


def test_concatenated_chunks_match_unchunked_conversation(spark, tokenizer):
    turn_numbers = [*range(200), *[7] * 100, None, 2**62]
    rows = [
        (1, turn, ["user", "assistant"][index % 2], f"turn {index} " * 9)
        for index, turn in enumerate(turn_numbers)
    ]
    rows += [(2, None, "assistant", f"unnumbered {index}") for index in range(100)]
    turns_df = make_df_with_extra_columns(spark, rows, CONVERSATIONS.schema)

    chunked_df = format_chats(turns_df, tokenizer, piece_bytes=1000)

    chunks, full_chats = (
        df.orderBy("conv_id", "piece").collect()
        for df in (chunked_df, format_chats(turns_df, tokenizer))
    )
    assert len(full_chats) == 2 and max(len(chunk.text) for chunk in chunks) < 1200
    for column in ("text", "token_ids", "loss_mask"):
        assert list(chain(*(row[column] for row in chunks))) == list(
            chain(*(row[column] for row in full_chats))
        )
    assert set(
        collect_sorted_rows(
            compute_chat_digests(chunked_df, tokenizer), *DIGEST_COLUMNS
        )
    ) == expected_digests(rows)
