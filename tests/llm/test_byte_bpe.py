"""Tests for byte-level BPE, using round trips and tiktoken as the reference implementation."""

from __future__ import annotations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_df_with_extra_columns,
    random_words,
)
from tests.support import collect_sorted_rows
from ticketrail.llm.arrays import RaggedArray
from ticketrail.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    pre_token_starts,
)
from ticketrail.llm.perfect_hash import PerfectHash
from ticketrail.llm.texts import to_code_points, to_strings
from ticketrail.llm.vocabularies import resolve_tokenizer_path

ASSIGNED_CHARS = st.characters(exclude_categories=["Cn", "Cs"])
EDGE_CASE_CHARS = "''''   \n\t\x1c\x85\xa0　strevmldS1٣½.!é́中😀\x00"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def make_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@given(
    st.lists(
        st.text(EDGE_CASE_CHARS, max_size=12) | st.text(ASSIGNED_CHARS, max_size=12),
        max_size=5,
    )
)
@settings(max_examples=500, deadline=None, database=None)
def test_pre_tokenization_matches_split_pattern(texts):
    code_points = to_code_points(pa.array(texts, pa.string()))
    offsets = np.append(
        np.flatnonzero(pre_token_starts(code_points)), len(code_points.values)
    )
    expected = [
        pre_token for text in texts for pre_token in regex.findall(SPLIT_PATTERN, text)
    ]
    assert to_strings(RaggedArray(code_points.values, offsets)) == expected


def test_hash_is_minimal_perfect_and_rejects_unknown_tokens(vocabulary):
    tokens = list(vocabulary.ranks)
    unknown_tokens = [
        reversed_token
        for token in tokens
        if (reversed_token := token[::-1]) not in vocabulary.ranks
    ] + [b""]
    table = PerfectHash.of(RaggedArray.of_bytes(pa.array(tokens)))
    assert sorted(table.key_in_slot) == list(range(len(tokens)))
    indices = table.find(RaggedArray.of_bytes(pa.array(tokens + unknown_tokens)))
    assert indices.tolist() == [*range(len(tokens)), *[-1] * len(unknown_tokens)]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, name):
    vocabulary = Vocabulary.read(resolve_tokenizer_path(name))
    rng = Random(2)
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 20_001,
        "twice",
        "twice",
        " ".join(random_words(rng, 500) * 400),
    ]
    texts += ["".join(rng.choices(EDGE_CASE_CHARS, k=30)) for _ in range(300)]

    result = (
        decode(
            encode(
                make_df_with_extra_columns(spark, list(enumerate(texts))), vocabulary
            ),
            vocabulary,
        )
        .toArrow()
        .sort_by("doc_id")
    )

    reference_encoding = make_tiktoken_encoding(vocabulary)
    assert result["token_ids"].to_pylist() == [
        reference_encoding.encode_ordinary(text or "") for text in texts
    ]
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]
    assert_extra_columns_preserved(result)


def test_unicode_character_classes_match_tiktoken(spark, vocabulary):
    # Whether the apostrophe starts a contraction depends on the class of the character before it.
    code_points = (
        code
        for code in [*range(0x3100), *range(0x3100, 0x34000, 7)]
        if not 0xD800 <= code < 0xE000
    )
    text = "".join(f"{chr(code)}'s {chr(code)}1a" for code in code_points)
    token_ids = (
        encode(make_df_with_extra_columns(spark, [(1, text)]), vocabulary)
        .first()
        .token_ids
    )
    assert token_ids == make_tiktoken_encoding(vocabulary).encode_ordinary(text)


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary):
    docs_df = spark.sql("SELECT cast(x'61FF' AS STRING) AS text, 7 AS token_ids")
    assert (
        decode(encode(docs_df, vocabulary), vocabulary).first().decoded == "a�".encode()
    )


def test_out_of_vocabulary_ids_decode_to_null(spark, vocabulary):
    rows = list(enumerate([None, [], [64], [64, None], [-1], [10**6]]))
    decoded_df = decode(
        make_df_with_extra_columns(spark, rows, "doc_id LONG, token_ids ARRAY<INT>"),
        vocabulary,
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == list(
        enumerate([None, b"", b"a", None, None, None])
    )


def test_empty_input(spark, vocabulary):
    assert (
        decode(
            encode(make_df_with_extra_columns(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
