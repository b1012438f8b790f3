-- Each request once, with the members of its envelope if it succeeded.
WITH judged AS (
    SELECT DISTINCT run_id, page_no, attempt,
           CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS answer
    FROM api_responses
)
SELECT run_id, page_no, attempt, answer IS NOT NULL AS succeeded,
       coalesce([json_extract_string(s, '$.protocolSection.identificationModule.nctId')
                 FOR s IN json_extract(answer, '$.studies[*]')], []) AS ids,
       coalesce(CASE WHEN json_type(answer, '$.totalCount') IN ('BIGINT', 'UBIGINT')
                     THEN try_cast(json_extract(answer, '$.totalCount') AS BIGINT) END, 0) AS total_count,
       json_extract_string(answer, '$.nextPageToken') AS next_page_token
FROM judged
