-- needs: study_fields
SELECT DISTINCT nct_id, r.overall_status AS reported_status, t.overall_status AS stored_status,
       t.phase, t.enrollment_count
FROM study_fields r JOIN trials t USING (nct_id)
WHERE nct_id <> '' AND r.overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED')
  AND t.overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'NOT_YET_RECRUITING')
