"""DuckDB reference SQL for the corpus queries whose results can be expressed in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), records AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
       CASE WHEN refers_to IS NULL THEN greatest(1, (payload_bytes + 65535) // 65536) ELSE 1 END AS n_chunks
FROM records
"""

SHINGLE_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(1, n_words - 4)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

BENCHMARK_SEARCH = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark
), terms AS MATERIALIZED (
    SELECT kind, id, term, count(*) AS tf
    FROM texts, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) found(term)
    GROUP BY ALL
), lengths AS (
    SELECT id AS doc_id, sum(tf) AS n FROM terms WHERE kind = 'document' GROUP BY id
), norms AS (
    SELECT doc_id, 50 + (50 * n * count(*) OVER ()) // sum(n) OVER () AS m FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM terms WHERE kind = 'document' GROUP BY term
), scores AS (
    SELECT i.id AS item_id, doc_id, sum(w * ((1000000000 * d.tf) // (1000 * d.tf + 20 * m)))::BIGINT AS score
    FROM terms i JOIN terms d USING (term) JOIN weights USING (term) JOIN norms ON doc_id = d.id
    WHERE i.kind = 'item' AND d.kind = 'document'
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
"""
