-- needs: recent_trials
WITH times AS (
    SELECT phase, (is_completed OR is_terminated) AND completion_date < DATE '2026-01-01' AS ends,
           (CASE WHEN ends THEN completion_date ELSE DATE '2026-01-01' END - start_date)::INTEGER AS day_no
    FROM recent_trials
    WHERE start_year <= 2025
      AND (((is_completed OR is_terminated) AND completion_date > start_date)
           OR overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING'))
), steps AS (
    SELECT phase, day_no,
           (SELECT count(*) FROM times x
            WHERE x.phase IS NOT DISTINCT FROM t.phase AND x.day_no >= t.day_no) AS at_risk,
           count(*) AS ended
    FROM times t WHERE ends GROUP BY phase, day_no
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY phase ORDER BY day_no) AS still_running FROM steps
