-- needs: study_fields
WITH changes AS (
    SELECT nct_id, fetched_at, record_id, overall_status,
           row_number() OVER w = 1 OR overall_status IS DISTINCT FROM lag(overall_status) OVER w AS opens
    FROM study_fields WHERE nct_id <> '' AND fetched_at IS NOT NULL
    WINDOW w AS (PARTITION BY nct_id ORDER BY fetched_at, record_id)
), versions AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY nct_id ORDER BY fetched_at, record_id))::INTEGER AS version_no
    FROM changes
)
SELECT nct_id, version_no, overall_status, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY nct_id ORDER BY version_no) AS valid_to, count(*) AS record_count
FROM versions GROUP BY nct_id, version_no, overall_status
