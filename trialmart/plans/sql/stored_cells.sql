-- Every stored value as text, with its table, a number for its row, and its column.
SELECT 'trials' AS table_name, * FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM trials)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'sponsors' AS table_name, * FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM sponsors)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'conditions' AS table_name, * FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM conditions)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'locations' AS table_name, * FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM locations)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'trial_sponsors' AS table_name, * FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM trial_sponsors)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'trial_conditions' AS table_name, * FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM trial_conditions)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
