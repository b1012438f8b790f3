-- needs: logged_requests, page_answers
WITH runs AS (
    SELECT run_id, count(*) AS requests, count(*) FILTER (NOT succeeded) AS failed_requests,
           count(DISTINCT page_no) FILTER (succeeded) AS pages_answered
    FROM logged_requests GROUP BY ALL
), received AS (
    SELECT run_id, count(*) AS elements, count(DISTINCT nullif(id, '')) AS trials
    FROM (SELECT run_id, unnest(ids) AS id FROM page_answers) GROUP BY ALL
)
SELECT runs.*, total_count AS announced_total, coalesce(elements, 0) AS received_studies,
       coalesce(trials, 0) AS distinct_ids, total_count - coalesce(trials, 0) AS shortfall
FROM runs
LEFT JOIN (FROM page_answers WHERE page_no = 1) USING (run_id)
LEFT JOIN received USING (run_id)
