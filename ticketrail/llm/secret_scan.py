"""Detect credentials in text.

Three fixed regexes produce the base findings. In addition, every value in a credential context is scored by
its estimated guess cost, which distinguishes real passwords, however short, from placeholders and prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.frames import with_struct_fields
from ticketrail.llm.guess_cost import LONGEST_WORD, find_min_cost_segmentation
from ticketrail.llm.texts import (
    SPACE,
    CharacterMap,
    chunks,
    to_code_points,
    lower_case,
    apply_text_udf,
    sanitize_text,
    split_words,
    to_strings,
)

# Maps each base kind to its regex, which captures the secret, and the minimum length of that capture.
BASE_KINDS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
GUESSED_KIND = "credential"

# Credential contexts: after a credential name, after a command-line flag, in a header and in a URL.
_SECRET_NAME_PATTERN = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret|private)[_-]?key)"
_SECRET_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]*[^\s"',;.)]))"""
_CONTEXT_PATTERNS = (
    rf"""{_SECRET_NAME_PATTERN}["']?(?:[ \t]*(?::=|=>|[:=])[ \t]*| is:? +){_SECRET_VALUE_PATTERN}""",
    rf"--{_SECRET_NAME_PATTERN} +{_SECRET_VALUE_PATTERN}",
    rf"(?:Bearer|Authorization: Basic) +{_SECRET_VALUE_PATTERN}",
    r"://[^\s:/@]+:([^\s/@]+)@",
)
# Values that only refer to a secret: variables, templates and calls.
_VARIABLE_REFERENCE_PATTERN = re.compile(r"\$[A-Z_]+$|\$?[{(<\[]|%\w+%$|[\w.]+[(\[]")

# Common passwords and placeholders, most likely first.
COMMON_PASSWORDS = (
    *(
        "password",
        "123456",
        "qwerty",
        "admin",
        "secret",
        "test",
        "changeme",
        "example",
        "letmein",
        "welcome",
    ),
    *(
        "default",
        "root",
        "login",
        "guest",
        "user",
        "pass",
        "token",
        "key",
        "your",
        "here",
        "dummy",
        "sample",
    ),
    *(
        "placeholder",
        "redacted",
        "required",
        "none",
        "null",
        "true",
        "false",
        "iloveyou",
        "monkey",
        "dragon",
    ),
    *(
        "master",
        "sunshine",
        "princess",
        "football",
        "baseball",
        "shadow",
        "summer",
        "winter",
        "hello",
        "love",
    ),
)

_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "guess_bits": pa.float64(),
        "patterns": pa.string(),
        "match_start": pa.int32(),
    }
)
_FINDINGS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, guess_bits: DOUBLE, patterns: STRING, match_start: INT>>"
_NORMALIZE_CHARS = CharacterMap(
    lambda char: lower_case(char) if char.isalpha() else SPACE
)


def get_most_common_words(
    docs: DataFrame, count: int = 30_000, text_col: str = "text"
) -> list[str]:
    """Return the full corpus's most frequent words, which an attacker would try first. Ties sort alphabetically."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in filter(len, batches)):
            chunk_counts = pa.concat_tables(
                _count_words(texts[chunk]) for chunk in chunks(texts)
            )
            yield from chunk_counts.group_by("word", use_threads=False).aggregate(
                [("uses", "sum")]
            ).to_batches()

    counts_df = docs.select(sanitize_text(F.col(text_col)).alias("text")).mapInArrow(
        count_words, "word STRING, uses_sum LONG"
    )
    ranked_df = (
        counts_df.groupBy("word")
        .agg(F.sum("uses_sum").alias("uses"))
        .orderBy(F.desc("uses"), "word")
    )
    return ranked_df.limit(count).toArrow()["word"].to_pylist()


def scan_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    min_bits: float = 30.0,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the findings in each full text, sorted by ``match_start`` and then kind.

    A finding has a ``kind`` and the ``start`` and exclusive ``end`` of the secret itself, in code points.
    Base findings are always reported. Any other value in a credential context is reported as ``credential`` if its
    guess cost is at least ``min_bits``, using a dictionary of common passwords followed by ``words``. Findings in
    such a context also include their ``guess_bits`` and the ``patterns`` of their minimum-cost segmentation.

    ``match_start`` is the start of the full base pattern match, which for an assignment is the credential name.
    For all other kinds it equals ``start``.

    Null and empty texts have no findings. Rows are scanned independently, without a shuffle. Other columns pass
    through, but an existing ``secrets`` column is replaced.
    """
    ranks = {
        word: rank
        for rank, word in enumerate(dict.fromkeys([*COMMON_PASSWORDS, *words]), start=1)
    }
    secrets = apply_text_udf(
        lambda texts: _scan_texts(texts, ranks, min_bits),
        _FINDINGS_SCHEMA,
        F.col(text_col),
    )
    return with_struct_fields(docs, F.struct(secrets.alias("secrets")))


def _count_words(texts: pa.Array) -> pa.Table:
    words = split_words(_NORMALIZE_CHARS(to_code_points(texts)))
    valid_ids = np.flatnonzero(
        (words.spellings.lengths >= 3) & (words.spellings.lengths <= LONGEST_WORD)
    )
    vocabulary = pa.array(to_strings(words.spellings.take(valid_ids)), pa.string())
    return pa.table(
        {"word": vocabulary, "uses": np.bincount(words.numbers.values)[valid_ids]}
    )


def _scan_texts(texts: pa.Array, ranks: Mapping[str, int], min_bits: float) -> pa.Array:
    base_findings = [
        (row, start, end, kind, match_start)
        for kind, (pattern, min_length) in BASE_KINDS.items()
        for row, start, end, _, match_start in _find_matches(texts, pattern)
        if end - start >= min_length
    ]
    guess_costs = {
        (row, start, end): find_min_cost_segmentation(value, ranks)
        for context in _CONTEXT_PATTERNS
        for row, start, end, value, _ in _find_matches(texts, context)
        if not _VARIABLE_REFERENCE_PATTERN.match(value)
    }
    base_spans = {finding[:3] for finding in base_findings}
    context_findings = [
        (row, start, end, GUESSED_KIND, start)
        for (row, start, end), (bits, _) in guess_costs.items()
        if bits >= min_bits and (row, start, end) not in base_spans
    ]

    findings: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row, start, end, kind, match_start in sorted(
        base_findings + context_findings, key=lambda finding: finding[-1]
    ):
        bits, segments = guess_costs.get((row, start, end), (None, ()))
        patterns = "+".join(segment.pattern for segment in segments) or None
        findings[row].append((kind, start, end, bits, patterns, match_start))
    return pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))


def _find_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, int, int, str, int]]:
    """Yield the row index, captured span, captured text and full-match start of each match.

    Texts are prefiltered with Arrow's much faster regex engine.
    """
    for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, *match.span(match.lastindex), match[
                match.lastindex
            ], match.start()
