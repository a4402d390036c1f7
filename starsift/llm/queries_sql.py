"""DuckDB reference implementations of the named queries that can be expressed in plain SQL."""

URL_FILTER = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

WARC_ARCHIVES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 AND page_id < last_id THEN last_id END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""

LEXICAL_SEARCH = r"""
WITH terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY ALL
), statistics AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY doc_id) AS n,
           (SELECT count(DISTINCT doc_id) FROM counts) AS n_documents, sum(tf) OVER () AS n_terms
    FROM counts
), postings AS (
    SELECT doc_id, term, floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT AS weight,
           (1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * n_documents) // n_terms)) AS impact
    FROM statistics
), scores AS (
    SELECT item_id, postings.doc_id, sum(weight * impact)::BIGINT AS score
    FROM terms JOIN postings USING (term)
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER best_first)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
WINDOW best_first AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY row_number() OVER best_first <= 10
"""
