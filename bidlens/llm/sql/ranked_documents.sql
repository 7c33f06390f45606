-- The 20 highest-scoring documents of each search item, by shared terms.
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
),
item_terms AS (
    SELECT item_id, term, count(*) AS times
    FROM (SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM (SELECT DISTINCT item_id, text FROM benchmark))
    GROUP BY ALL
),
totals AS (SELECT count(DISTINCT doc_id) AS all_docs, count(*) AS all_terms FROM doc_terms),
lengths AS (
    SELECT doc_id, 75 + (25 * count(*) * any_value(all_docs)) // any_value(all_terms) AS m
    FROM doc_terms, totals GROUP BY doc_id
),
counts AS (
    SELECT doc_id, term, count(*) AS tf FROM doc_terms SEMI JOIN item_terms USING (term) GROUP BY ALL
),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * any_value(all_docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM counts, totals GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, CAST(sum(times * w * ((1000000000 * tf) // (1000 * tf + 12 * m))) AS BIGINT) AS score
    FROM item_terms JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
