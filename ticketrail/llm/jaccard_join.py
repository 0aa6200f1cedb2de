"""Self-join of documents on the Jaccard similarity of their word n-grams, with Bayesian candidate pruning.

MinHash LSH banding generates candidate pairs. Each pair's signatures are then compared in rounds, and the pair is
pruned once the posterior probability that it reaches the threshold is below a tolerance. Only the texts of the
remaining candidates are shuffled to their tiles, where they are verified exactly. This follows BayesLSH-Lite
(Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.llm.arrays import (
    RaggedArray,
    matrix_to_ragged,
    concat_ranges,
    run_offsets,
    splitmix64,
    to_matrix,
)
from ticketrail.llm.frames import (
    DIGEST_COLUMNS,
    AliasedColumns,
    digest,
    map_groups,
    prefilter_by_keys,
    checkpoint_and_release,
)
from ticketrail.llm.similarity import (
    Links,
    SimilarityJoin,
    deduplicate_contents,
    checkpoint_items,
)
from ticketrail.llm.texts import (
    SPACE,
    CharacterMap,
    chunks,
    to_code_points,
    lower_case,
    apply_text_udf,
    sanitize_text,
    split_words,
)
from ticketrail.llm.tiles import assign_tiles, iter_tile_pairs

NUM_HASHES = 256
_HASHES_PER_ROUND = 32
# Only one byte of each MinHash value is stored, so two different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_VERIFY_CHUNK_BYTES = 2 * 2**20

_NORMALISE_MAP = CharacterMap(
    lambda character: SPACE if character.isspace() else lower_case(character)
)


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. A pair matches if its similarity on ``shingle_words``-word n-grams is at least ``threshold``.

    ``tolerance`` bounds both the probability that banding misses a pair at the threshold and the posterior at which
    a candidate is pruned. ``part_rows`` only controls how large buckets are split across tasks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-5
    part_rows: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and min(self.shingle_words, self.part_rows) > 0
        ):
            raise ValueError(f"settings out of range: {self}")

    def bands(self) -> tuple[int, int]:
        """Return the number and width of LSH bands: the widest, then the fewest, that satisfy the tolerance."""
        for band_width in range(NUM_HASHES, 0, -1):
            for num_bands in range(1, NUM_HASHES // band_width + 1):
                if (1 - self.threshold**band_width) ** num_bands <= self.tolerance:
                    return num_bands, band_width
        raise ValueError(
            f"{NUM_HASHES} hashes cannot find pairs of similarity {self.threshold} within the tolerance"
        )

    def fewest_agreements(self) -> list[int]:
        """Return the minimum hash matches needed to keep a candidate after each round, under a uniform prior."""
        similarity = np.linspace(0, 1 - 1e-9, 4001)
        match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        min_matches = []
        for num_compared in range(_HASHES_PER_ROUND, NUM_HASHES + 1, _HASHES_PER_ROUND):
            num_matches = np.arange(num_compared + 1)[:, None]
            log_likelihood = num_matches * np.log(match_prob) + (
                num_compared - num_matches
            ) * np.log1p(-match_prob)
            density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            posterior = density[:, similarity >= self.threshold - 1e-6].sum(
                axis=1
            ) / density.sum(axis=1)
            min_matches.append(int(np.argmax(posterior >= self.tolerance)))
        return min_matches


def jaccard_join(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarityJoin:
    """Link documents whose sets of word n-grams are similar. No pair below the threshold is ever linked.

    The full text is lowercased and split on whitespace. A text shorter than one n-gram is a single shingle; a null
    or blank text matches nothing. Each row is a separate document, even if its id is duplicated or null. A null id
    is used as the group id only if the group has no other id. Other columns are ignored.
    """
    text = sanitize_text(F.col(text_col))
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), *digest(text), text.alias("text")
    )
    sketch = apply_text_udf(
        lambda batch: _compute_minhash_sketches(batch, settings),
        "bands ARRAY<LONG>, signature BINARY",
        F.col("text"),
    )
    sketches = texts.select("id", *DIGEST_COLUMNS, F.inline(F.array(sketch)))
    items = checkpoint_items(
        sketches.withColumn("usable", F.col("signature").isNotNull())
    )
    contents = deduplicate_contents(items, "bands", "signature")

    candidate_filter = _CandidateFilter(settings.fewest_agreements())
    bucket_members = contents.select(
        "node", F.posexplode("bands").alias("band", "bucket")
    )
    tiled_sketches = assign_tiles(bucket_members, settings.part_rows).join(
        contents.select("node", "bands", "signature"), "node"
    )
    candidate_schema = "tile LONG, side INT, band INT, node LONG"
    candidates = map_groups(
        tiled_sketches,
        "tile",
        ["side"],
        candidate_filter.surviving_rows,
        candidate_schema,
    )

    tile_assignments = candidates.groupBy("node").agg(
        F.collect_list(F.struct("tile", "side", "band")).alias("visits")
    )
    doc_key = F.struct(F.col("lowest_id").alias("id"), *DIGEST_COLUMNS)
    candidate_docs = checkpoint_and_release(
        tile_assignments.join(contents, "node").withColumn("owner", doc_key)
    )
    candidate_texts = _join_one_row_per_key(
        texts.select(_document_key(), "text"), candidate_docs
    )
    tiles = candidate_texts.select(
        F.inline("visits"), "node", "lowest_id", "copies", "bands", "signature", "text"
    )
    return SimilarityJoin(
        items,
        contents,
        tiles,
        lambda batch: _verify_candidates(batch, candidate_filter, settings),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each ``jaccard_join`` group. Texts without words are always kept.

    If different texts in a group share that id, or the group has only null ids, ties are broken by digest.
    Other columns pass through.
    """
    linked_docs = (
        jaccard_join(docs, settings, id_col, text_col)
        .groups()
        .filter(F.col("n_links") > 0)
    )
    duplicate_keys = checkpoint_and_release(
        linked_docs.groupBy(_document_key(), "leads")
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    digest_high, digest_low = digest(sanitize_text(F.col(text_col)))
    aliased = AliasedColumns(
        docs,
        id=F.col(id_col).cast("long"),
        digest_high=digest_high,
        digest_low=digest_low,
    )
    keyed_docs = aliased.rows.withColumn("owner", _document_key())
    deduplicated = keyed_docs.join(duplicate_keys, "owner", "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("leads").select("owner")
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            _join_one_row_per_key(keyed_docs, repeated_canonical_keys)
        )
    return aliased.restore(deduplicated, {})


def _document_key() -> Column:
    """Build the join key that identifies a document. Inside a struct, null ids compare equal."""
    return F.struct("id", *DIGEST_COLUMNS).alias("owner")


def _join_one_row_per_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join each ``owner`` key in ``keys_df`` to one row of ``df``. Tasks deduplicate locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("owner").orderBy("owner"))
    numbered = prefilter_by_keys(df, keys_df, "owner").withColumn("number", row_number)
    return numbered.filter(F.col("number") == 1).drop("number").join(keys_df, "owner")


def _build_shingles(
    words: RaggedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one shingle per row, zero-padded for short texts, and the shingle count of each text."""
    counts = np.where(
        words.lengths > 0, np.maximum(words.lengths - shingle_size + 1, 1), 0
    )
    starts = concat_ranges(words.starts, counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    padded = np.append(words.values, np.zeros(shingle_size, words.values.dtype))
    return (
        np.stack(
            [
                padded[starts + offset] * (starts + offset < text_ends)
                for offset in range(shingle_size)
            ]
        ).T,
        counts,
    )


def _hash_rows(matrix: np.ndarray, seeds: np.ndarray | int = 0) -> np.ndarray:
    hashes = np.zeros(len(matrix), np.uint64) + seeds
    for column in matrix.T:
        hashes = splitmix64(hashes) ^ column
    return splitmix64(hashes)


def _compute_minhash_sketches(texts: pa.Array, settings: JaccardSettings) -> pa.Array:
    """Compute each text's band keys and signature (one byte per MinHash value), or null if it has no words."""
    words = split_words(_NORMALISE_MAP(to_code_points(texts)))
    hashed_words = words.numbers.holding(words.spellings.hashes()[words.numbers.values])
    shingles, counts = _build_shingles(hashed_words, settings.shingle_words)
    hashes = RaggedArray.of_lengths(_hash_rows(shingles).astype(np.uint32), counts)
    has_shingles = counts > 0
    starts = hashes.starts[has_shingles]

    minhashes = np.zeros((NUM_HASHES, len(texts)), np.uint32)
    permuted = np.empty_like(hashes.values)
    for row, multiplier in zip(
        minhashes, splitmix64(np.arange(NUM_HASHES)).astype(np.uint32) | 1
    ):
        row[has_shingles] = np.minimum.reduceat(
            np.multiply(hashes.values, multiplier, out=permuted), starts
        )

    num_bands, band_width = settings.bands()
    band_ids = np.tile(np.arange(num_bands, dtype=np.uint64), len(texts))
    band_keys = _hash_rows(
        minhashes[: num_bands * band_width].T.reshape(-1, band_width), band_ids
    ).view(np.int64)
    signatures = splitmix64(minhashes.T).astype(np.uint8)
    fields = [
        matrix_to_ragged(band_keys.reshape(-1, num_bands)).to_lists(),
        matrix_to_ragged(signatures).to_binary(),
    ]
    return pa.StructArray.from_arrays(
        fields, ["bands", "signature"], mask=pa.array(~has_shingles)
    )


@dataclass(frozen=True)
class _CandidateFilter:
    fewest_agreements: list[int]

    def pairs(self, tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs that remain after pruning. Each pair is emitted only for its first matching band."""
        band = tiles["band"].to_numpy()
        band_keys = (
            RaggedArray.of_lists(tiles["bands"]).values.reshape(len(tiles), -1).T.copy()
        )
        hashes_by_round = (
            to_matrix(tiles["signature"], np.uint8)
            .reshape(len(tiles), -1, _HASHES_PER_ROUND)
            .swapaxes(0, 1)
        )
        for left, right in iter_tile_pairs(tiles):
            for prior_band in range(band[left].max(initial=0)):
                is_new = (
                    band_keys[prior_band][left] != band_keys[prior_band][right]
                ) | (band[left] <= prior_band)
                left, right = left[is_new], right[is_new]
            num_matches = np.zeros(len(left), np.int64)
            for hashes, min_matches in zip(hashes_by_round, self.fewest_agreements):
                num_matches += np.count_nonzero(hashes[left] == hashes[right], axis=1)
                is_candidate = num_matches >= min_matches
                left = left[is_candidate]
                right = right[is_candidate]
                num_matches = num_matches[is_candidate]
            yield left, right

    def surviving_rows(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in self.pairs(tiles):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.select(["tile", "side", "band", "node"]).filter(is_candidate)


def _verify_candidates(
    tiles: pa.RecordBatch, candidate_filter: _CandidateFilter, settings: JaccardSettings
) -> Links:
    """Yield pairs whose exact similarity meets the threshold. At most two text chunks are shingled at a time."""
    chunk_starts = [chunk.start for chunk in chunks(tiles["text"], _VERIFY_CHUNK_BYTES)]
    chunk_ids = np.searchsorted(chunk_starts, np.arange(len(tiles)), "right")
    for left, right in candidate_filter.pairs(tiles):
        order = np.lexsort((chunk_ids[right], chunk_ids[left]))
        for pairs in np.split(
            order, run_offsets(chunk_ids[left[order]], chunk_ids[right[order]])[1:-1]
        ):
            row_indices, set_indices = np.unique(
                np.concatenate([left[pairs], right[pairs]]), return_inverse=True
            )
            shingle_sets = _build_shingle_sets(
                tiles["text"].take(row_indices), settings.shingle_words
            )
            similarity = _jaccard(shingle_sets, *set_indices.reshape(2, -1))
            is_match = similarity >= settings.threshold
            yield left[pairs][is_match], right[pairs][is_match], similarity[is_match]


def _build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct shingle ids, assigned from the words themselves rather than from a hash."""
    word_ids = split_words(_NORMALISE_MAP(to_code_points(texts))).numbers
    shingles, counts = _build_shingles(
        word_ids.holding(word_ids.values.astype(np.int32) + 1), shingle_size
    )
    _, shingle_ids = matrix_to_ragged(shingles).distinct()
    packed_keys = np.sort(np.repeat(np.arange(len(texts)), counts) << 32 | shingle_ids)
    packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
    return RaggedArray(
        packed_keys & 0xFFFFFFFF,
        np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32),
    )


def _jaccard(sets: RaggedArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    intersection_sizes = np.zeros(len(left), np.int64)
    in_left = np.zeros(sets.values.max(initial=0) + 1, bool)
    offsets = run_offsets(left)
    for start, end in zip(offsets, offsets[1:]):
        left_set = sets.take(left[start : start + 1]).values
        right_sets = sets.take(right[start:end])
        in_left[left_set] = True
        intersection_sizes[start:end] = right_sets.holding(
            in_left[right_sets.values]
        ).sums()
        in_left[left_set] = False
    return intersection_sizes / (
        sets.lengths[left] + sets.lengths[right] - intersection_sizes
    )
