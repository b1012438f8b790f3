-- needs: table_sponsors as mentioned
SELECT coalesce(s.sponsor_id,
                (SELECT coalesce(max(sponsor_id), 0) FROM sponsors)
                + row_number() OVER (PARTITION BY s.sponsor_id IS NULL ORDER BY m.sponsor_id)) AS sponsor_id,
       sponsor_name,
       CASE WHEN m.sponsor_id IS NULL THEN s.sponsor_class ELSE m.sponsor_class END AS sponsor_class,
       CASE WHEN s.sponsor_id IS NULL THEN 'inserted'
            WHEN m.sponsor_id IS NOT NULL AND m.sponsor_class IS DISTINCT FROM s.sponsor_class THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM sponsors s FULL JOIN mentioned m USING (sponsor_name)
