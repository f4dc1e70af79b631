"""DuckDB SQL equivalents of the :mod:`care_trends.llm.queries` queries expressible in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS kept
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(page_id = kept, 'response', 'revisit') AS record_type, nullif(kept, page_id) AS refers_to
FROM originals
"""
