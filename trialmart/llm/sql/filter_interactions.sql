WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           if(len(words) < 200, 'A', '')
           || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
),
kinds AS (SELECT part, good, toxic, fails, count(*) AS documents FROM judged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
),
fates AS (
    SELECT *, filter_order[step] AS letter, contains(fails, filter_order[step]) AS fails_here,
           translate(fails, left(filter_order, step - 1), '') <> fails AS gone
    FROM kinds, steps
),
counted AS (
    SELECT part, filter_order, step, letter,
           sum(if(NOT gone AND NOT fails_here, documents, 0))::BIGINT AS kept,
           sum(if(NOT gone AND fails_here, documents, 0))::BIGINT AS removed,
           sum(if(gone AND fails_here, documents, 0))::BIGINT AS redundant,
           sum(if(fails = letter, documents, 0))::BIGINT AS unique_fails,
           sum(if(NOT gone AND fails_here AND good, documents, 0))::BIGINT AS good_lost,
           sum(if(NOT gone AND fails_here AND toxic, documents, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley, letter AS "filter"
FROM counted
