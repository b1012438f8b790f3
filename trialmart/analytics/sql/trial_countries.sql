SELECT DISTINCT nct_id, country FROM locations WHERE country IS NOT NULL
