"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its affixes, its character n-grams and its entry in a lexicon. Learned transitions
model dependencies between adjacent words, and forward-backward gives per-word language probabilities. Labels are
document-level, so the model is trained on synthetic code-switched text built by concatenating sampled passages.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.llm.arrays import RaggedArray, concat_ranges, run_offsets, splitmix64
from ticketrail.llm.chain import label_posteriors
from ticketrail.llm.frames import with_struct_fields
from ticketrail.llm.texts import (
    CHUNK_BYTES,
    SPACE,
    CharacterMap,
    TokenizedTexts,
    to_code_points,
    lower_case,
    apply_text_udf,
    sanitize_text,
    split_words,
)
from ticketrail.operators.ordering import preceding_frame

UNDETERMINED = "und"
# Together with the feature hash size, this caps the model sent to every task at 128 MB.
MAX_LANGUAGES = 256
_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 4
_MIN_LEXICON_FREQUENCY = 3

_TRAINING_STEPS = 100
_PASSAGES_PER_STEP = 256
_PASSAGES_PER_CHAIN = 4
_MEAN_PASSAGE_WORDS = 16
_LEARNING_RATE = 0.05
_TRANSITION_LEARNING_RATE = 0.5

_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, lang_spans ARRAY<STRUCT<start: INT, end: INT, lang: STRING>>"
_NORMALIZE_CHARS = CharacterMap(
    lambda character: (
        lower_case(character) if unicodedata.category(character)[0] in "LM" else SPACE
    )
)
_IS_LETTER = CharacterMap(str.isalpha)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. The lexicon maps sorted word hashes to their most frequent language and a confidence level."""

    languages: list[str]
    lexicon_words: np.ndarray
    lexicon_entries: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: RaggedArray) -> RaggedArray:
        """Return the hashed feature indices of each word.

        Words are padded with spaces, so n-grams that include the padding represent prefixes and suffixes.
        N-grams that end on the leading space carry no information and are replaced by the lexicon feature.
        """
        padded = RaggedArray.of_lengths(
            np.full(len(words.values) + 2 * len(words), SPACE), words.lengths + 2
        )
        padded.values[concat_ranges(padded.starts + 1, words.lengths)] = words.values
        char_hashes = splitmix64(padded.values)
        has_previous = ~padded.firsts()

        ngrams = np.empty((len(char_hashes), _MAX_NGRAM_LENGTH), np.uint64)
        ngrams[:, 0] = ngram_hashes = char_hashes
        for prefix_length in range(1, _MAX_NGRAM_LENGTH):
            ngrams[:, prefix_length] = ngram_hashes = (
                splitmix64(np.roll(ngram_hashes, 1) * has_previous, prefix_length)
                + char_hashes
            )

        word_hashes = words.hashes()
        lexicon_indices = np.searchsorted(self.lexicon_words, word_hashes, "right") - 1
        entries = np.where(
            self.lexicon_words[lexicon_indices] == word_hashes,
            self.lexicon_entries[lexicon_indices],
            -1,
        )
        ngrams[padded.starts] = splitmix64(entries, _MAX_NGRAM_LENGTH)[:, None]
        feature_indices = (ngrams >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
        return RaggedArray(feature_indices.ravel(), padded.offsets * _MAX_NGRAM_LENGTH)

    def scores(self, features: RaggedArray) -> np.ndarray:
        """Return the log-potential of each language (rows) for each word (columns)."""
        return np.stack(
            [
                np.add.reduceat(weights.take(features.values), features.starts)
                for weights in self.weights
            ]
        )


def fit_language_model(
    docs: DataFrame,
    sample_chars: int = 4_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
    seed: int = 0,
) -> LanguageModel:
    """Fit the CRF on a bounded sample of labelled documents.

    ``sample_chars`` is split equally across languages. Whole documents are sampled in text-hash order until each
    language's quota is reached, so the sample exceeds the bound by at most one document per language. Rows with
    no language or no letters are ignored, and duplicate rows count once. The model does not depend on
    how the rows are ordered or partitioned.
    """
    sample = _sample_documents(docs, sample_chars, text_col, lang_col, seed)
    languages, doc_labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    words = _tokenize(sample["text"].combine_chunks())
    labels = doc_labels[words.numbers.owners()]

    weights = np.zeros((len(languages), 2**_FEATURE_BITS), np.float32)
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    model = LanguageModel(
        languages.tolist(), *_build_lexicon(words, labels), weights, transitions
    )
    if len(labels):
        _train_crf(model, words, labels, np.random.default_rng(seed))
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Label every word of each text, and add ``lang_pred``, ``score`` and ``lang_spans``. Does not shuffle.

    ``lang_pred`` is the language with the largest expected share of the text's letters, with ties going to the first
    by name, and ``score`` is that share. ``lang_spans`` are runs of words with the same most likely language, as
    end-exclusive code point offsets. A text that is null or has no letters is ``und`` with a score of 0, as is every
    text if the model has no languages. Existing columns with these names are replaced; others pass through.
    """
    chunk_bytes = CHUNK_BYTES * 16 // max(len(model.languages), 16)
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: _predict_languages(texts, model),
            _RESULT_SCHEMA,
            F.col(text_col),
            chunk_bytes,
        ),
    )


def _sample_documents(
    docs: DataFrame, sample_chars: int, text_col: str, lang_col: str, seed: int
) -> pa.Table:
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(F.col(text_col)).alias("text"),
    )
    sample_key = F.xxhash64(F.lit(seed), "text") / 2.0**64 + 0.5
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumns({"draw": sample_key, "chars": F.length("text")})

    distinct_docs = labelled.select("lang", "draw", "chars").distinct()
    lang_stats = (
        distinct_docs.groupBy("lang")
        .agg(F.sum("chars"), F.min("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} different values")
    char_quota = sample_chars / max(len(lang_stats), 1)

    # Presample about twice the quota so that the exact cutoff only has to sort a small group.
    thresholds = [
        F.lit(value)
        for lang, total_chars, min_key in lang_stats
        for value in (lang, max(2 * char_quota / total_chars, min_key))
    ]
    presampled = labelled.filter(
        F.col("draw")
        <= F.create_map(*thresholds).cast("map<string, double>")[F.col("lang")]
    ).distinct()
    preceding_chars = F.sum("chars").over(
        preceding_frame(Window.partitionBy("lang").orderBy("draw"))
    )
    sample = presampled.withColumn(
        "earlier", F.coalesce(preceding_chars, F.lit(0))
    ).filter(F.col("earlier") < char_quota)
    return (
        sample.select("lang", "draw", "text")
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(_NORMALIZE_CHARS(to_code_points(texts)))


def _build_lexicon(
    words: TokenizedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes of frequent words, and entries encoding each one's top language and its share in quarters."""
    pairs, counts = np.unique(
        words.numbers.values * MAX_LANGUAGES + labels, return_counts=True
    )
    word_ids, lang_ids = np.divmod(pairs, MAX_LANGUAGES)
    counts_by_word = RaggedArray(counts, run_offsets(word_ids))
    most_frequent = np.lexsort((-counts, word_ids))[counts_by_word.starts]
    totals = counts_by_word.sums()
    entries = lang_ids[most_frequent] * 5 + 4 * counts[most_frequent] // totals
    is_frequent = totals >= _MIN_LEXICON_FREQUENCY
    # Prepend an "unknown" sentinel so that every binary search returns a valid index.
    hashes = np.append(np.uint64(0), words.spellings.hashes()[is_frequent])
    entries = np.append(-1, entries[is_frequent])
    order = np.argsort(hashes)
    return hashes[order], entries[order]


def _train_crf(
    model: LanguageModel,
    words: TokenizedTexts,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Maximise the conditional likelihood of mixed-language sequences with AdaGrad. ``labels`` must be sorted."""
    num_languages = len(model.languages)
    weight_squared_grads = np.full_like(model.weights, 1e-2)
    transition_squared_grads = np.full_like(model.transitions, 1e-2)
    for _ in range(_TRAINING_STEPS):
        sequences = _sample_mixed_sequences(run_offsets(labels), rng)
        targets = labels[sequences.values]
        is_start = sequences.firsts()
        features = model.features(
            words.spellings.take(words.numbers.values[sequences.values])
        )
        posteriors, expected_transitions = label_posteriors(
            model.scores(features), is_start, model.transitions
        )

        errors = (targets == np.arange(num_languages)[:, None]) - posteriors
        for weights, squared_grads, error in zip(
            model.weights, weight_squared_grads, errors
        ):
            gradient = np.bincount(
                features.values, np.repeat(error, features.lengths), len(weights)
            )
            _apply_adagrad_step(weights, squared_grads, gradient, _LEARNING_RATE)
        observed_transitions = np.bincount(
            (targets[:-1] * num_languages + targets[1:])[~is_start[1:]],
            minlength=num_languages**2,
        ).reshape(num_languages, num_languages)
        _apply_adagrad_step(
            model.transitions,
            transition_squared_grads,
            observed_transitions - expected_transitions,
            _TRANSITION_LEARNING_RATE,
        )


def _sample_mixed_sequences(
    language_offsets: np.ndarray, rng: np.random.Generator
) -> RaggedArray:
    """Sample sequences of word positions, each concatenating a few passages in randomly chosen languages."""
    lang_ids = rng.integers(len(language_offsets) - 1, size=_PASSAGES_PER_STEP)
    starts = rng.integers(language_offsets[lang_ids], language_offsets[lang_ids + 1])
    target_lengths = rng.geometric(1 / _MEAN_PASSAGE_WORDS, _PASSAGES_PER_STEP)
    lengths = np.minimum(target_lengths, language_offsets[lang_ids + 1] - starts)
    return RaggedArray.of_lengths(
        concat_ranges(starts, lengths),
        lengths.reshape(-1, _PASSAGES_PER_CHAIN).sum(axis=1),
    )


def _apply_adagrad_step(
    parameters: np.ndarray,
    squared_grads: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    gradient = gradient.astype(np.float32)
    squared_grads += gradient**2
    parameters += learning_rate * gradient / np.sqrt(squared_grads)


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words = _tokenize(texts)
    sequences = words.numbers
    letter_counts = _IS_LETTER(words.spellings).sums()[sequences.values]
    posteriors = np.zeros((1, len(letter_counts)))
    if model.languages:
        scores = model.scores(model.features(words.spellings)).take(
            sequences.values, axis=1
        )
        posteriors, _ = label_posteriors(scores, sequences.firsts(), model.transitions)

    expected_letters = np.stack(
        [
            sequences.holding(posterior * letter_counts).sums()
            for posterior in posteriors
        ]
    )
    is_known = expected_letters.sum(axis=0) > 0
    score = np.divide(
        expected_letters.max(axis=0),
        expected_letters.sum(axis=0),
        out=np.zeros(len(texts)),
        where=is_known,
    )
    lang_names = pa.array([*model.languages, UNDETERMINED])
    predicted = lang_names.take(
        np.where(is_known, expected_letters.argmax(axis=0), len(model.languages))
    )

    text_indices = sequences.owners()
    labels = posteriors.argmax(axis=0)
    runs = run_offsets(text_indices, labels)
    first_word, last_word = (
        positions[is_known[text_indices[runs[:-1]]]]
        for positions in (runs[:-1], runs[1:] - 1)
    )
    span_ends = (
        words.starts[last_word] + words.spellings.lengths[sequences.values[last_word]]
    )
    spans = pa.StructArray.from_arrays(
        [
            pa.array(words.starts[first_word], pa.int32()),
            pa.array(span_ends, pa.int32()),
            lang_names.take(labels[first_word]),
        ],
        ["start", "end", "lang"],
    )
    span_offsets = pa.array(
        np.searchsorted(text_indices[first_word], np.arange(len(texts) + 1)), pa.int32()
    )
    fields = [predicted, pa.array(score), pa.ListArray.from_arrays(span_offsets, spans)]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "lang_spans"])
