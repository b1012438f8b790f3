SELECT nullif(nct_id, '') AS nct_id, nullif(brief_title, '') AS brief_title,
       nullif(official_title, '') AS official_title, nullif(why_stopped, '') AS why_stopped,
       start_date, enrollment_count, has_results
FROM trials WHERE start_date >= DATE '2010-01-01'
