"""Score toxicity from the density of weighted lexicon terms in a text.

The lexicon is seeded with a short list of insults. Training on labelled documents adds words and stems in any
language, sets the weights, and calibrates density to a probability. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.arrays import RaggedArray, concat_ranges, run_offsets
from ticketrail.llm.frames import checkpoint_and_release, with_struct_fields
from ticketrail.llm.lexicon_matching import (
    TermMatcher,
    normalize_texts,
    build_term_patterns,
)
from ticketrail.llm.texts import (
    SPACE,
    chunks,
    apply_text_udf,
    sanitize_text,
    split_words,
    to_strings,
)

# Common English insults, and harmless phrases that contain one.
INSULTS = (
    *(
        "asshole*",
        "bastard*",
        "bitch*",
        "cretin*",
        "disgusting",
        "dumb",
        "dumbass*",
        "fuck*",
        "go to hell",
        "idiot*",
    ),
    *(
        "imbecile*",
        "jerk",
        "kill yourself",
        "loser*",
        "moron*",
        "pathetic",
        "scum*",
        "shut up",
        "stupid*",
        "worthless",
    ),
)
HARMLESS_PHRASES = (
    *(
        "bastard sword",
        "clown fish",
        "dumb luck",
        "dumb terminal",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
    ),
    *("pond scum", "soap scum", "take out the trash", "trash bag", "trash can"),
)

# Smoothing added to every word count, so that one match cannot give a very short text an extreme density.
_PADDING_WORDS = 20
# A term is a document *feature* if it occurs at least once per this many words. Rarer occurrences are noise.
_MAX_WORDS_PER_OCCURRENCE = 400
_STEM_LENGTHS = range(3, 9)
_MIN_LIFT = 10
# Minimum log-likelihood gain for a learned term, roughly the log of the number of candidate terms.
_MIN_GAIN = 10.0
_PRIOR_DOCUMENTS = 2


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exception phrases. The log-odds of toxicity are ``bias + slope * sqrt(density)``."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 0.8)
    )
    exceptions: Sequence[str] = HARMLESS_PHRASES
    bias: float = -4.0
    slope: float = 50.0


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1, a ``density`` and the distinct matched ``terms`` for each full text.

    Density is the total match weight per word. If several terms start at the same word, only the highest weight
    counts. Null and empty texts score the same as texts with no matches. Rows are scored independently. Other
    columns pass through, but existing columns with the output names are replaced.
    """
    # The automaton keeps the last of any terms that normalize identically, so sort by ascending weight.
    terms = sorted(lexicon.weights, key=lambda term: (lexicon.weights[term], term))
    matcher = TermMatcher(terms, lexicon.exceptions)
    weights = np.array([lexicon.weights[term] for term in terms])

    def score_texts(texts: pa.Array) -> pa.Array:
        normalized = normalize_texts(texts)
        text_ids, term_ids, positions = matcher.find(normalized)
        order = np.lexsort((-term_ids, positions))
        best_matches = order[run_offsets(positions[order])[:-1]]
        text_ids = text_ids[best_matches]
        term_ids = term_ids[best_matches]
        density = np.bincount(text_ids, weights[term_ids], len(texts)) / (
            _count_words(normalized) + _PADDING_WORDS
        )
        doc_terms, _ = _count_terms_per_text(text_ids, term_ids, len(texts))
        matched_terms = pa.ListArray.from_arrays(
            doc_terms.offsets, pa.array(terms, pa.string()).take(doc_terms.values)
        )
        fields = [
            _sigmoid(lexicon.bias + lexicon.slope * np.sqrt(np.maximum(density, 0))),
            density,
            matched_terms,
        ]
        return pa.StructArray.from_arrays(fields, ["score", "density", "terms"])

    return with_struct_fields(
        docs,
        apply_text_udf(
            score_texts,
            "score DOUBLE, density DOUBLE, terms ARRAY<STRING>",
            F.col(text_col),
        ),
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = Lexicon(),
    examples_per_class: int = 20_000,
    max_terms: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Extend, reweight and calibrate a lexicon on at most ``examples_per_class`` ids per label.

    Spark computes the document frequency of each word and stem feature. The top ``max_terms`` candidates are then
    selected greedily by marginal gain, which excludes rare words from a heavily duplicated text.

    Labels other than 0 and 1, null ids and null texts are ignored. An id with conflicting labels is toxic, and
    texts are deduplicated. If either class has no examples, ``seed_lexicon`` is returned unchanged.
    """
    sample_df, toxic_rate = _sample_labels(
        labels, examples_per_class, id_col, label_col
    )
    texts_df = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).filter(F.col("text").isNotNull())
    labelled_df = texts_df.join(F.broadcast(sample_df), "id").select(
        sanitize_text(F.col("text")).alias("text"), "toxic"
    )
    examples_df = checkpoint_and_release(
        labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(examples_df.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return seed_lexicon

    seed_patterns = set(build_term_patterns(list(seed_lexicon.weights)))
    candidates = _find_candidate_terms(
        examples_df, class_counts[True], class_counts[False], max_terms
    )
    terms = [
        *seed_lexicon.weights,
        *(
            term
            for term, pattern in zip(candidates, build_term_patterns(candidates))
            if pattern not in seed_patterns
        ),
    ]
    matcher = TermMatcher(terms, seed_lexicon.exceptions)
    doc_terms, is_toxic = _collect_examples(
        examples_df,
        apply_text_udf(
            lambda texts: _extract_term_features(texts, matcher),
            "array<long>",
            F.col("text"),
        ),
    )
    doc_terms = RaggedArray.of_lists(doc_terms)

    # Sampling was stratified by class, so weight the examples to restore the true class proportions.
    sample_weights = np.where(
        is_toxic,
        toxic_rate / class_counts[True],
        (1 - toxic_rate) / class_counts[False],
    ) * len(is_toxic)
    doc_freq, toxic_doc_freq = (
        _sum_by_term(doc_terms, weights, len(terms))
        for weights in (sample_weights, sample_weights * is_toxic)
    )
    priors = np.array([seed_lexicon.weights.get(term, toxic_rate) for term in terms])
    precision = (toxic_doc_freq + _PRIOR_DOCUMENTS * priors) / (
        doc_freq + _PRIOR_DOCUMENTS
    )
    selected_ids = _select_terms_by_gain(
        doc_terms, is_toxic, len(seed_lexicon.weights), build_term_patterns(terms)
    )
    lexicon = replace(
        seed_lexicon,
        weights={terms[term_id]: float(precision[term_id]) for term_id in selected_ids},
    )

    density, _ = _collect_examples(
        score_toxicity(examples_df, lexicon), F.col("density")
    )
    return _calibrate_lexicon(
        lexicon, np.sqrt(density.to_numpy()), is_toxic, sample_weights
    )


def _sample_labels(
    labels: DataFrame, max_per_class: int, id_col: str, label_col: str
) -> tuple[DataFrame, float]:
    """Return up to ``max_per_class`` ids per class with a ``toxic`` flag, and the toxic rate of all labelled ids."""
    valid_df = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    deduped_df = checkpoint_and_release(
        valid_df.groupBy(F.col(id_col).alias("id")).agg(
            F.max(F.col(label_col) == 1).alias("toxic")
        )
    )
    class_dfs = deduped_df.filter(~F.col("toxic")), deduped_df.filter("toxic")
    clean_df, toxic_df = (
        df.orderBy(F.xxhash64("id")).limit(max_per_class) for df in class_dfs
    )
    return (
        clean_df.union(toxic_df),
        deduped_df.agg(F.avg(F.col("toxic").cast("int"))).first()[0],
    )


def _collect_examples(
    examples: DataFrame, feature: Column
) -> tuple[pa.Array, np.ndarray]:
    """Collect each example's feature value and label to the driver in a deterministic order."""
    table = (
        examples.select(
            feature.alias("figure"), "toxic", F.xxhash64("text").alias("key")
        )
        .toArrow()
        .sort_by("key")
    )
    return table["figure"].combine_chunks(), table["toxic"].to_numpy()


def _find_candidate_terms(
    examples: DataFrame, toxic_total: int, clean_total: int, max_terms: int
) -> list[str]:
    counts_df = examples.mapInArrow(
        _count_document_frequencies, "term STRING, toxic LONG, clean LONG"
    )
    totals_df = counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    lift = (F.col("toxic") / toxic_total) / ((F.col("clean") + 0.5) / clean_total)
    candidates_df = totals_df.filter((F.col("toxic") > 1) & (lift >= _MIN_LIFT))
    # Among terms that match the same documents, the longest is the least likely to cause false positives.
    ranked_df = candidates_df.orderBy(
        F.desc(F.col("toxic") * F.log(lift)), F.desc(F.length("term")), "term"
    )
    return [row.term for row in ranked_df.take(max_terms)]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of each word and stem feature, per chunk."""
    for docs in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        words = split_words(normalize_texts(docs["text"]))
        vocabulary, word_terms = _extract_words_and_stems(words.spellings)
        occurrences = word_terms.take(words.numbers.values)
        doc_terms = _filter_dense_terms(
            words.numbers.owners()[occurrences.owners()],
            occurrences.values,
            words.numbers.lengths,
        )
        is_toxic = docs["toxic"].to_numpy(zero_copy_only=False)
        counts = [
            _sum_by_term(doc_terms, class_mask, len(vocabulary)).astype(np.int64)
            for class_mask in (is_toxic, ~is_toxic)
        ]
        nonzero_ids = np.flatnonzero(counts[0] + counts[1])
        terms = pa.array(to_strings(vocabulary.take(nonzero_ids)), pa.string())
        yield pa.record_batch(
            {
                "term": terms,
                "toxic": counts[0][nonzero_ids],
                "clean": counts[1][nonzero_ids],
            }
        )


def _extract_words_and_stems(words: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Return the term vocabulary and each word's term ids: the word itself, then its stems."""
    stem_counts = np.clip(
        words.lengths - _STEM_LENGTHS.start + 1, 0, len(_STEM_LENGTHS)
    )
    slots = RaggedArray.of_lengths(np.empty((stem_counts + 1).sum()), stem_counts + 1)
    word_ids = slots.owners()
    positions = slots.positions()
    # Slice each stem with one extra character, which is then overwritten by the wildcard asterisk.
    lengths = np.where(
        positions > 0, _STEM_LENGTHS.start + positions, words.lengths[word_ids]
    )
    terms = RaggedArray.of_lengths(
        np.pad(words.values, (0, 1))[concat_ranges(words.starts[word_ids], lengths)],
        lengths,
    )
    terms.values[terms.offsets[1:][positions > 0] - 1] = ord("*")
    vocabulary, term_ids = terms.distinct()
    return vocabulary, slots.holding(term_ids)


def _extract_term_features(texts: pa.Array, matcher: TermMatcher) -> pa.Array:
    normalized = normalize_texts(texts)
    text_ids, term_ids, _ = matcher.find(normalized)
    return _filter_dense_terms(text_ids, term_ids, _count_words(normalized)).to_lists()


def _filter_dense_terms(
    text_ids: np.ndarray, term_ids: np.ndarray, word_counts: np.ndarray
) -> RaggedArray:
    doc_terms, counts = _count_terms_per_text(text_ids, term_ids, len(word_counts))
    return doc_terms.without(
        counts * _MAX_WORDS_PER_OCCURRENCE < word_counts[doc_terms.owners()]
    )


def _count_terms_per_text(
    text_ids: np.ndarray, term_ids: np.ndarray, num_texts: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct term ids and their occurrence counts."""
    pairs, counts = np.unique(text_ids << 32 | term_ids, return_counts=True)
    return (
        RaggedArray(
            pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(num_texts + 1) << 32)
        ),
        counts,
    )


def _sum_by_term(
    doc_terms: RaggedArray, doc_weights: np.ndarray, num_terms: int
) -> np.ndarray:
    """For each term, sum the weights of the documents that have it as a feature."""
    return np.bincount(
        doc_terms.values, np.repeat(doc_weights, doc_terms.lengths), num_terms
    )


def _count_words(normalized: RaggedArray) -> np.ndarray:
    in_word = normalized.values != SPACE
    return normalized.holding(
        in_word & (normalized.firsts() | ~np.roll(in_word, 1))
    ).sums()


def _select_terms_by_gain(
    doc_terms: RaggedArray,
    is_toxic: np.ndarray,
    num_seed_terms: int,
    patterns: list[str],
) -> list[int]:
    """Select the first ``num_seed_terms`` terms, then greedily add those with enough log-likelihood gain.

    Each selected term halves the weight of the toxic documents that have it as a feature. Those documents stop
    counting toward longer and shorter variants of the term, which would only match the same word again.
    """
    toxic_doc_terms = doc_terms.take(np.flatnonzero(is_toxic))
    doc_ids = toxic_doc_terms.owners()
    term_ids = toxic_doc_terms.values
    clean_hits = _sum_by_term(doc_terms, ~is_toxic, len(patterns))
    clean_total = np.count_nonzero(~is_toxic)
    selected_ids = []
    doc_weights = np.ones(len(toxic_doc_terms))
    while len(selected_ids) < len(patterns):
        toxic_hits = np.bincount(term_ids, doc_weights[doc_ids], len(patterns))
        base_rate = (doc_weights.sum() + 1) / (doc_weights.sum() + 1 + clean_total)
        rate = np.clip(
            toxic_hits / np.maximum(toxic_hits + clean_hits, 1e-12), base_rate, 1 - 1e-9
        )
        gain = toxic_hits * np.log(rate / base_rate) + clean_hits * np.log(
            (1 - rate) / (1 - base_rate)
        )
        best_id = (
            len(selected_ids)
            if len(selected_ids) < num_seed_terms
            else int(gain.argmax())
        )
        if len(selected_ids) >= num_seed_terms and gain[best_id] < _MIN_GAIN:
            break
        selected_ids.append(best_id)
        has_term = (
            np.bincount(doc_ids[term_ids == best_id], minlength=len(doc_weights)) > 0
        )
        doc_weights[has_term] /= 2
        is_variant = np.array(
            [
                pattern.startswith(patterns[best_id])
                or patterns[best_id].startswith(pattern)
                for pattern in patterns
            ]
        )
        keep_mask = ~(has_term[doc_ids] & is_variant[term_ids])
        doc_ids = doc_ids[keep_mask]
        term_ids = term_ids[keep_mask]
    return selected_ids


def _calibrate_lexicon(
    lexicon: Lexicon,
    raw_scores: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
) -> Lexicon:
    """Fit a logistic regression by damped Newton steps. A weak prior at the current values keeps separable fits finite."""
    features = np.column_stack([np.ones(len(raw_scores)), raw_scores])
    prior = np.array([lexicon.bias, lexicon.slope])
    l2_penalty = 1 / np.array([2.0, 50.0]) ** 2
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (
            sample_weights * (is_toxic - predicted)
        ) - l2_penalty * (coefficients - prior)
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + np.diag(l2_penalty)
        coefficients += np.linalg.solve(hessian, gradient) / 2
    return replace(
        lexicon, bias=float(coefficients[0]), slope=max(float(coefficients[1]), 0.0)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
