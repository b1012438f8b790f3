-- needs: logged_requests
SELECT run_id, page_no, attempt, generate_subscripts(ids, 1)::INTEGER AS study_no, total_count, next_page_token,
       unnest(ids) AS nct_id
FROM logged_requests
