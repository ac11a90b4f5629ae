"""DuckDB reference queries for testing the corpus jobs that can be expressed in SQL."""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND first < page_id, 'revisit', 'response') AS record_type,
       if(payload_bytes >= 100 AND first < page_id, first, NULL) AS refers_to
FROM payloads
"""

REPEATED_PASSAGE_REPORT = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word,
           generate_subscripts(words, 1) AS position
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM words
), starts AS (
    SELECT *, position + 34 <= size AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT doc_id, position, word, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
