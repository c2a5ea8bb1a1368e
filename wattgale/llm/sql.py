"""What five of the corpus queries return, stated a second time in plain DuckDB SQL. The tests compare the two."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

BENCHMARK_HITS = rf"""
WITH worded AS (
    SELECT *, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), placed AS (
    SELECT doc_id, item_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), runs AS (
    SELECT *,
           list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), item_windows AS (
    SELECT DISTINCT item_id, run FROM runs WHERE doc_id IS NULL AND len(run) = least(n, 10)
), hits AS (
    SELECT runs.doc_id, item_windows.item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM runs, (SELECT DISTINCT len(run) AS width FROM item_windows), item_windows
    WHERE runs.doc_id IS NOT NULL AND runs.run[:width] = item_windows.run AND width = len(item_windows.run)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items FROM hits GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached (doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

ARCHIVED_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
       original AS refers_to
FROM originals
"""

BEST_MATCHES = rf"""
WITH worded AS (
    SELECT *, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME SELECT true AS is_item, item_id, text FROM benchmark)
), totals AS (
    SELECT count(*) AS documents, sum(len(words))::BIGINT AS terms FROM worded WHERE NOT is_item AND len(words) > 0
), postings AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df, any_value(n) AS n
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS term FROM worded WHERE NOT is_item)
    GROUP BY doc_id, term
), scored AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * documents // terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest(words) AS term FROM worded WHERE is_item) JOIN postings USING (term), totals
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
