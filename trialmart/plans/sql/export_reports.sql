-- needs: headline_kpis, starts_by_year_phase, status_mix, class_completion, top_sponsors, class_duration
-- needs: top_conditions, intervention_mix, intervention_trend, sites_by_country, sites_by_state, class_reach
SELECT 'q1_1_kpis.csv' AS file_name, count(*) AS row_count, true AS succeeded FROM headline_kpis
UNION ALL SELECT 'q1_2_trials_over_time.csv', count(*), true FROM starts_by_year_phase
UNION ALL SELECT 'q1_3_status_breakdown.csv', count(*), true FROM status_mix
UNION ALL SELECT 'q2_1_class_completion_rates.csv', count(*), true FROM class_completion
UNION ALL SELECT 'q2_2_top_20_sponsors.csv', count(*), true FROM top_sponsors
UNION ALL SELECT 'q2_3_duration_by_class.csv', count(*), true FROM class_duration
UNION ALL SELECT 'q3_1_top_25_conditions.csv', count(*), true FROM top_conditions
UNION ALL SELECT 'q3_2_intervention_types.csv', count(*), true FROM intervention_mix
UNION ALL SELECT 'q3_3_intervention_over_time.csv', count(*), true FROM intervention_trend
UNION ALL SELECT 'q4_1_trials_by_country.csv', count(*), true FROM sites_by_country
UNION ALL SELECT 'q4_2_trials_by_us_state.csv', count(*), true FROM sites_by_state
UNION ALL SELECT 'q4_3_geographic_reach_by_class.csv', count(*), true FROM class_reach
