-- needs: listed_pages, load_rejects
WITH counted AS (
    SELECT file_name, coalesce(len(elements) - coalesce(n, 0), 0) AS loaded, coalesce(n, 0) AS skipped
    FROM listed_pages LEFT JOIN (SELECT file_name, count(*) AS n FROM load_rejects GROUP BY ALL) USING (file_name)
)
SELECT *, (sum(loaded) OVER (ORDER BY file_name))::BIGINT AS running_loaded FROM counted
