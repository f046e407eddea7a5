WITH words AS (
    SELECT doc_id, unnest(all_words) AS w1, generate_subscripts(all_words, 1) AS place
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS all_words
        FROM documents
    )
),
trigrams AS (
    SELECT *, lag(w1) OVER w AS w2, lag(w1, 2) OVER w AS w3
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT
        doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY w1) - count(*) OVER (PARTITION BY doc_id, w1) AS c1,
        count(w2) OVER (PARTITION BY w1, w2) - count(w2) OVER (PARTITION BY doc_id, w1, w2) AS c2,
        count(w3) OVER (PARTITION BY w1, w2, w3)
            - count(w3) OVER (PARTITION BY doc_id, w1, w2, w3) AS c3
    FROM trigrams
),
scores AS (
    SELECT doc_id, c1, ln(CASE
        WHEN c3 > 0 THEN c3 / lag(c2) OVER earlier
        WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER earlier
        WHEN c1 > 0 THEN pow(0.4, least(place, 3) - 1) * c1 / c0
        ELSE pow(0.4, least(place, 3)) / (c0 + 1)
    END) AS score
    FROM elsewhere WINDOW earlier AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id, count(score) AS n_words, count(*) FILTER (c1 = 0) AS n_unknown,
    coalesce(sum(score), 0) AS log_score, exp(-avg(score)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
