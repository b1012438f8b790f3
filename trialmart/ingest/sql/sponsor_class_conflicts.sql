-- needs: unnest_sponsors, table_sponsors
WITH votes AS (
    SELECT sponsor_name, sponsor_class AS voted, count(*) AS n FROM unnest_sponsors GROUP BY ALL
)
SELECT sponsor_name, sum(n)::BIGINT AS mentions, sponsor_class AS first_class,
       first(voted ORDER BY voted IS NULL, n DESC, voted) AS majority_class,
       max(n) FILTER (voted IS NOT NULL) AS majority_mentions
FROM votes JOIN table_sponsors USING (sponsor_name)
GROUP BY sponsor_name, sponsor_class HAVING count(*) > 1
