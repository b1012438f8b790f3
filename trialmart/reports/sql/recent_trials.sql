-- The trials that the reports cover.
SELECT *, year(start_date)::INTEGER AS start_year,
       coalesce(overall_status = 'COMPLETED', false) AS is_completed,
       coalesce(overall_status = 'TERMINATED', false) AS is_terminated,
       coalesce(overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'NOT_YET_RECRUITING'), false) AS is_active
FROM trials
WHERE start_date >= DATE '2010-01-01'
