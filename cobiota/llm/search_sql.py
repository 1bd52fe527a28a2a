"""Ranked search in DuckDB SQL, using exhaustive BM25 scoring."""

BEST_DOCUMENTS_PER_ITEM = r"""
    WITH texts AS (
        SELECT true AS is_document, row_number() OVER () AS number, doc_id AS id, text FROM documents
        UNION ALL
        SELECT false, row_number() OVER (), item_id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    ),
    occurrences AS (
        SELECT is_document, number, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    ),
    postings AS (SELECT number, id, term, count(*) AS tf FROM occurrences WHERE is_document GROUP BY ALL),
    lengths AS (SELECT number, sum(tf) AS n FROM postings GROUP BY ALL),
    corpus AS (SELECT count(*) AS n_documents, sum(n) AS n_terms FROM lengths),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM postings, corpus GROUP BY term, n_documents
    ),
    scores AS (
        SELECT q.number AS query, q.id AS item_id, p.number, p.id AS doc_id,
               sum(w * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_documents // n_terms))))::BIGINT AS score
        FROM occurrences q JOIN weights USING (term) JOIN postings p USING (term)
        JOIN lengths ON lengths.number = p.number, corpus
        WHERE NOT q.is_document
        GROUP BY ALL
    )
    SELECT item_id, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
