-- needs: sponsor_merge_candidates
-- Follows every chain from every sponsor to higher ids, so it suits small tables only.
WITH RECURSIVE edges (src, dst) AS MATERIALIZED (
    SELECT unnest([sponsor_id_a, sponsor_id_b]), unnest([sponsor_id_b, sponsor_id_a]) FROM sponsor_merge_candidates
), reached (origin, sponsor_id) AS (
    SELECT sponsor_id, sponsor_id FROM sponsors
    UNION
    SELECT origin, dst FROM reached JOIN edges ON src = sponsor_id WHERE dst > origin
), members AS (
    SELECT *, (SELECT min(origin) FROM reached WHERE sponsor_id = s.sponsor_id) AS organisation,
           (SELECT count(DISTINCT nct_id) FROM trial_sponsors SEMI JOIN trials USING (nct_id)
            WHERE sponsor_id = s.sponsor_id) AS trial_count
    FROM sponsors s
), survivors AS (
    SELECT sponsor_id, trial_count, first_value(sponsor_id) OVER ranked AS survivor_id,
           first_value(sponsor_name) OVER ranked AS survivor_name,
           first_value(sponsor_class IGNORE NULLS) OVER ranked AS survivor_class, count(*) OVER ranked AS group_size
    FROM members
    WINDOW ranked AS (PARTITION BY organisation ORDER BY trial_count DESC, sponsor_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), moved AS (
    SELECT DISTINCT nct_id, survivor_id, lead_or_collaborator FROM trial_sponsors JOIN survivors USING (sponsor_id)
)
SELECT *, (SELECT count(*) FROM moved WHERE survivor_id = s.survivor_id) AS survivor_links FROM survivors s
