-- needs: page_answers
WITH RECURSIVE saved AS (
    SELECT run_id, page_no, len(ids) AS study_count, next_page_token FROM page_answers WHERE page_no = 1
    UNION ALL
    SELECT a.run_id, a.page_no, len(a.ids), a.next_page_token
    FROM saved s JOIN page_answers a ON a.run_id = s.run_id AND a.page_no = s.page_no + 1
    WHERE s.next_page_token <> '' AND len(a.ids) > 0
), endings AS (
    SELECT s.run_id, CASE WHEN coalesce(s.next_page_token, '') = '' THEN 'complete'
                          WHEN a.run_id IS NULL THEN 'failed' ELSE 'empty_page' END AS outcome
    FROM saved s LEFT JOIN page_answers a ON a.run_id = s.run_id AND a.page_no = s.page_no + 1
    QUALIFY s.page_no = max(s.page_no) OVER (PARTITION BY s.run_id)
)
SELECT run_id, printf('page_%04d.json', page_no) AS file_name, study_count, outcome
FROM saved JOIN endings USING (run_id)
