"""Tests for lexicon-based toxicity scoring. The offensive sentences here are synthetic test data."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_df_with_extra_columns,
    random_words,
)
from tests.support import get_physical_plan, collect_sorted_rows
from ticketrail.llm.lexicon_matching import TermMatcher, normalize_texts
from ticketrail.llm.toxicity import Lexicon, fit_lexicon, score_toxicity

TERMS = ["idiot", "loser*", "scum", "shut up", "cabrón"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You IDIOT!", ["idiot"]),
        (
            "1d10t, id!ot, ídíót, ｉｄｉｏｔ, іdіоt, id​iot, 𝐢𝐝𝐢𝐨𝐭, @idiot$$$",
            ["idiot"] * 8,
        ),
        ("l0sers and 1osers", ["loser*"] * 2),
        ("$cum", ["scum"]),
        ("shut,\n  up", ["shut up"]),
        ("idiotic closer scumble", []),
        ("pond scum", []),
        ("scum in the p0nd, scum on the pond", ["scum"]),
        ("CABRÓN, not cabron", ["cabrón"]),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_exceptions(text, expected):
    text_indices, term_indices, _ = TermMatcher(TERMS, ["pond scum"]).find(
        normalize_texts(pa.array(["shut pond", text, "up"]))
    )
    assert [TERMS[index] for index in term_indices] == expected
    assert set(text_indices) <= {1}


def test_density_matches_normalized_weighted_word_count(spark):
    rng = Random(10)
    weights = {"bad*": 0.5, "baddest": 2.0, "mean": 1.0}
    texts = [
        " ".join(
            rng.choices(["bad", "baddest", "mean", "meant", "not", "ok"], k=length)
        )
        for length in range(60)
    ]

    def compute_density(text: str) -> float:
        words = re.sub(r"not bad\b", "", text).split()
        return (
            0.5 * words.count("bad") + 2 * words.count("baddest") + words.count("mean")
        ) / (len(text.split()) + 20)

    scored_df = score_toxicity(
        make_df_with_extra_columns(spark, list(enumerate(texts))),
        Lexicon(weights, ["not bad"]),
    )
    assert [
        row[1] for row in collect_sorted_rows(scored_df, "doc_id", "density")
    ] == pytest.approx(list(map(compute_density, texts)))
    assert "Exchange" not in get_physical_plan(scored_df)


def test_scores_null_empty_duplicate_and_long_texts(spark):
    filler = "a calm and friendly sentence " * 60_000
    texts = [
        None,
        "",
        "!!!",
        "you stupid idiot",
        "you stupid idiot",
        filler + "idiot",
        filler + "idiot " * 9000,
    ]
    result = (
        score_toxicity(make_df_with_extra_columns(spark, list(enumerate(texts))))
        .toArrow()
        .sort_by("doc_id")
    )

    scores = result["score"].to_pylist()
    assert [score >= 0.5 for score in scores] == [
        False,
        False,
        False,
        True,
        True,
        False,
        True,
    ]
    assert (
        0 < scores[0] == scores[1] == scores[2] < scores[5]
        and scores[3] == scores[4] <= 1
    )
    assert result["terms"].to_pylist()[2:4] == [[], ["idiot*", "stupid*"]]
    assert_extra_columns_preserved(result)


def test_fit_lexicon_learns_stem_that_matches_unseen_forms(spark):
    rng = Random(11)
    vocabulary = random_words(rng, 300)
    toxic_words = ("zorg" + suffix for suffix in random_words(rng, 200))
    texts = [
        " ".join(
            rng.choices(vocabulary, k=60)
            + [next(toxic_words) for _ in range(2 * (n < 40))]
        )
        for n in range(400)
    ]
    docs_df = make_df_with_extra_columns(
        spark, [*enumerate(texts), (0, texts[0]), (400, None), (None, "zorgish")]
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(401)] + [
        (1, 0),
        (50, None),
        (51, 7),
        (None, 1),
    ]

    lexicon = fit_lexicon(
        docs_df, make_df_with_extra_columns(spark, labels, "doc_id LONG, toxic INT")
    )

    assert lexicon.weights.keys() - Lexicon().weights.keys() == {"zorg*"}
    unseen_df = make_df_with_extra_columns(
        spark, [(1, f"{texts[99]} z0rgful Zorgness"), (2, texts[99])]
    )
    assert [
        score >= 0.5
        for _, score in collect_sorted_rows(
            score_toxicity(unseen_df, lexicon), "doc_id", "score"
        )
    ] == [True, False]


def test_fit_lexicon_returns_default_without_both_classes(spark):
    docs_df = make_df_with_extra_columns(spark, [])
    assert (
        fit_lexicon(
            docs_df,
            make_df_with_extra_columns(spark, [(1, 1)], "doc_id LONG, toxic INT"),
        )
        == Lexicon()
    )
    assert score_toxicity(docs_df).collect() == []
    assert (
        score_toxicity(
            make_df_with_extra_columns(spark, [(1, "idiot")]), Lexicon({}, ())
        )
        .first()
        .terms
        == []
    )
