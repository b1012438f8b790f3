WITH reasons AS (
    SELECT nct_id, overall_status, regexp_extract_all(lower(why_stopped), '[\p{L}\p{Nd}]+') AS words
    FROM trials WHERE overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED')
), phrases AS (
    SELECT nct_id, overall_status, unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase
    FROM reasons
), counted AS (
    SELECT overall_status, phrase, count(DISTINCT nct_id) AS trial_count FROM phrases GROUP BY ALL
)
SELECT overall_status, (row_number() OVER w)::INTEGER AS phrase_rank, phrase, trial_count
FROM counted
WINDOW w AS (PARTITION BY overall_status ORDER BY trial_count DESC, phrase)
QUALIFY phrase_rank <= 25
