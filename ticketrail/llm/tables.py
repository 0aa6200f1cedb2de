"""The corpus tables and their declared schemas."""

from __future__ import annotations

from ticketrail.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
LABELS = InputTable("labels", "doc_id BIGINT, quality INT, toxic INT")
EMBEDDINGS = InputTable(
    "embeddings", "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
)
CONVERSATIONS = InputTable(
    "conversations", "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
)
