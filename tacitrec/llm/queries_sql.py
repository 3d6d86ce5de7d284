"""Reference DuckDB SQL that computes the expected results of corpus queries for tests."""

EXACT_DUPLICATE_GROUPS = r"""
WITH digests AS (
    SELECT
        doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS digest
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER equal_texts AS keep_id,
    count(*) OVER equal_texts AS group_size,
    row_number() OVER (equal_texts ORDER BY doc_id) = 1 AS kept,
    digest AS text_sha256
FROM digests
WINDOW equal_texts AS (PARTITION BY digest)
"""
