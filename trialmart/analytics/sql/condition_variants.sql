-- needs: studied_conditions
WITH members AS (
    SELECT condition_id, condition_name,
           coalesce(nullif(list_sort(list_distinct(regexp_extract_all(lower(condition_name), '[\p{L}\p{Nd}]+'))), []),
                    ['#' || condition_id]) AS word_set,
           (SELECT count(*) FROM studied_conditions s WHERE s.condition_id = c.condition_id) AS trial_count
    FROM conditions c
), reach AS (
    SELECT word_set, count(DISTINCT nct_id) AS group_trials
    FROM members LEFT JOIN studied_conditions USING (condition_id) GROUP BY ALL
)
SELECT condition_id, trial_count, first(condition_id) OVER w AS canonical_id,
       first(condition_name) OVER w AS canonical_name, count(*) OVER (PARTITION BY word_set) AS group_size,
       group_trials
FROM members JOIN reach USING (word_set)
WINDOW w AS (PARTITION BY word_set ORDER BY trial_count DESC, condition_id)
