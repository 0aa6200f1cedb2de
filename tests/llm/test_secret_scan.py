"""Tests for secret scanning. All passwords, keys and tokens here are fake test data."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import assert_extra_columns_preserved, make_df_with_extra_columns
from ticketrail.llm.guess_cost import (
    brute_force_bits,
    find_min_cost_segmentation,
    find_patterns,
)
from ticketrail.llm.secret_scan import get_most_common_words, scan_secrets

WORD_RANKS = {"password": 1, "pass": 2, "word": 3, "horse": 900}
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_baseline_spans(text: str) -> list[str]:
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


@pytest.mark.parametrize(
    ("password", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("horse1987-06-21", ["word", "date"]),
        ("zxcvbnHORSE", ["walk", "word"]),
        ("abcdefgh", ["walk"]),
        ("horsehorsehorse", ["repeat"]),
        ("k7#Qpassword99999999", ["brute", "word", "repeat"]),
        ("", []),
    ],
)
def test_segments_passwords_into_expected_patterns(password, patterns):
    assert [
        segment.pattern
        for segment in find_min_cost_segmentation(password, WORD_RANKS)[1]
    ] == patterns


@given(
    st.lists(
        st.sampled_from(["pass", "w0rd", "qwe", "1999", "aa", "Z", "7", "İ"]),
        max_size=3,
    ).map("".join)
)
@settings(deadline=None, database=None)
def test_min_cost_segmentation_matches_exhaustive_search(password):
    patterns = list(find_patterns(password, WORD_RANKS))

    def enumerate_costs(start: int) -> list[float]:
        steps = [
            (segment.end, segment.bits)
            for segment in patterns
            if segment.start == start
        ]
        steps += [
            (end, (end - start) * brute_force_bits(password))
            for end in range(start + 1, len(password) + 1)
        ]
        return [
            bits + 2 + suffix_cost
            for end, bits in steps
            for suffix_cost in enumerate_costs(end)
        ] or [0.0]

    cost, segments = find_min_cost_segmentation(password, WORD_RANKS)
    assert cost == pytest.approx(min(enumerate_costs(0)))
    assert (
        "".join(password[segment.start : segment.end] for segment in segments)
        == password
    )


def test_guess_cost_detects_credentials_and_ignores_placeholders(spark):
    cases = {
        "😀 pwd = 'Xk9#mQ2$'": [("credential", "Xk9#mQ2$")],
        "the password is t7!Kq0zP.": [("credential", "t7!Kq0zP")],
        "db://admin:r8Vw%2Lq@host.invalid --token Zp3kW9xq": [
            ("credential", "r8Vw%2Lq"),
            ("credential", "Zp3kW9xq"),
        ],
        "password: changeme, pwd=qwerty123, token: xxxxxxxx, secret=${VAULT_Q7}": [],
        "the secret is perseverance": [],
        "password=passwordpassword": [("assign", "passwordpassword")],
        "filler " * 300_000 + "pwd: " + "k7#Q" * 9000: [("credential", "k7#Q" * 9000)],
        "": [],
        None: [],
    }
    texts = [*cases, *cases]
    result = (
        scan_secrets(
            make_df_with_extra_columns(spark, list(enumerate(texts))), ["perseverance"]
        )
        .toArrow()
        .sort_by("doc_id")
    )

    for text, secrets in zip(texts, result["secrets"].to_pylist()):
        assert [
            (secret["kind"], text[secret["start"] : secret["end"]])
            for secret in secrets
        ] == cases[text]
    assert result["secrets"][5][0]["guess_bits"].as_py() < 5
    assert_extra_columns_preserved(result)


def test_most_common_words_are_ranked_by_corpus_frequency(spark):
    docs_df = make_df_with_extra_columns(
        spark, [(1, "Rare, ok: common COMMON"), (2, None), (3, "common also 12345")]
    )
    assert get_most_common_words(docs_df, 2) == ["common", "also"]


def test_empty_corpus_returns_no_rows(spark):
    docs_df = make_df_with_extra_columns(spark, [])
    assert scan_secrets(docs_df, get_most_common_words(docs_df)).collect() == []
