"""Tests for the n-gram Jaccard join, checked against brute-force pairwise comparison."""

from __future__ import annotations

from math import comb
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    expected_groups,
    make_df_with_extra_columns,
    find_linked_pairs,
    random_words,
    mutate_words,
)
from tests.support import get_physical_plan, collect_sorted_rows
from ticketrail.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_join,
)

GROUP_COLUMNS = ("id", "n_links", "group_id", "kept")


def shingles(text: str | None, shingle_size: int = 5) -> set:
    words = (text or "").lower().split()
    return {
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size and intersection_size / (
        len(left) + len(right) - intersection_size
    )


def expected_pairs(
    texts: list, shingle_size: int = 5, threshold: float = 0.8
) -> list[tuple[int, int]]:
    return find_linked_pairs(
        [shingles(text, shingle_size) for text in texts],
        lambda left, right: jaccard(left, right) >= threshold,
    )


@pytest.mark.parametrize(
    "settings",
    [JaccardSettings(part_rows=8), JaccardSettings(0.5, 2)],
    ids=["tiled", "loose"],
)
def test_groups_and_pairs_match_brute_force_near_threshold(spark, settings):
    rng = Random(8)
    originals = [random_words(rng, length) for length in (12, 60, 100, 150)]
    texts = list(
        dict.fromkeys(
            mutate_words(rng.choice(originals), rng, rng.randrange(4))
            for _ in range(200)
        )
    )
    pairs = expected_pairs(texts, settings.shingle_words, settings.threshold)
    shingle_sets = [shingles(text, settings.shingle_words) for text in texts]

    join = jaccard_join(
        make_df_with_extra_columns(spark, list(enumerate(texts))), settings
    )

    assert collect_sorted_rows(join.groups(), *GROUP_COLUMNS) == expected_groups(
        len(texts), pairs
    )
    assert collect_sorted_rows(join.pairs()) == [
        (left, right, jaccard(shingle_sets[left], shingle_sets[right]))
        for left, right in pairs
    ]


def test_pruning_drops_dissimilar_pairs_early_and_retains_pairs_at_threshold():
    def pass_probability(similarity: float, rounds: int) -> float:
        round_pmf = [
            comb(32, matches) * similarity**matches * (1 - similarity) ** (32 - matches)
            for matches in range(33)
        ]
        probabilities = np.ones(1)
        for min_matches in JaccardSettings().fewest_agreements()[:rounds]:
            probabilities = np.convolve(probabilities, round_pmf)
            probabilities[:min_matches] = 0
        return probabilities.sum()

    assert pass_probability(0.2, rounds=1) < 0.01
    assert pass_probability(0.6, rounds=8) < 0.01
    assert pass_probability(0.8, rounds=8) > 1 - 1e-4


def test_handles_edge_case_and_long_texts(spark):
    rng = Random(9)
    long_text = random_words(rng, 400_000)
    nine_words = random_words(rng, 9)
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "Two  words"),
        (4, "Two  words"),
        (None, "two\nWORDS"),
        (4, "other"),
    ]
    rows += [
        (5, " ".join(long_text)),
        (6, mutate_words(long_text, rng, 50)),
        (7, " ".join(long_text[:300_000])),
    ]
    # These share four of five shingles, so their similarity is exactly the threshold.
    rows += [(8, " ".join(nine_words)), (9, " ".join(nine_words[:8]))]

    result = drop_near_duplicates(make_df_with_extra_columns(spark, rows)).toArrow()

    assert collect_sorted_rows(result, "doc_id", "text") == [
        rows[index] for index in (0, 1, 2, 3, 6, 7, 9, 10)
    ]
    assert_extra_columns_preserved(result)


def test_empty_input(spark):
    assert drop_near_duplicates(make_df_with_extra_columns(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_signature():
    with pytest.raises(ValueError, match="cannot find"):
        JaccardSettings(threshold=0.01).bands()


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rng = Random(8)
    groups = {
        "same id": [5, 5, 5, 9],
        "no ids": [None, None, None],
        "one id": [None, None, 7],
    }
    originals = {name: random_words(rng, 300) for name in groups}
    rows = [
        (doc_id, mutate_words(originals[name], rng, 1), name)
        for name, ids in groups.items()
        for doc_id in ids
    ]
    schema = "doc_id LONG, text STRING, name STRING"

    deduped_df, reversed_deduped_df = (
        drop_near_duplicates(make_df_with_extra_columns(spark, input_rows, schema))
        for input_rows in (rows, rows[::-1] * 3)
    )
    assert collect_sorted_rows(deduped_df, "name", "doc_id") == [
        ("no ids", None),
        ("one id", 7),
        ("same id", 5),
    ]
    assert collect_sorted_rows(
        reversed_deduped_df, "name", "text"
    ) == collect_sorted_rows(deduped_df, "name", "text")
    assert "row_number(), 1, Partial" in get_physical_plan(reversed_deduped_df)
