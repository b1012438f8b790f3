-- Compares every pair of sponsors, so it suits small tables only.
WITH keyed AS (
    SELECT sponsor_id, sponsor_name,
           array_to_string([w FOR w IN regexp_extract_all(lower(sponsor_name), '[\p{L}\p{Nd}]+')
                            IF w NOT IN ('inc', 'llc', 'ltd', 'co')], '') AS match_key
    FROM sponsors WHERE match_key <> ''
), shortened AS (
    SELECT *, [left(match_key, i) || substr(match_key, i + 2) FOR i IN range(length(match_key))] AS cuts FROM keyed
)
SELECT a.sponsor_id AS sponsor_id_a, b.sponsor_id AS sponsor_id_b, a.sponsor_name AS name_a,
       b.sponsor_name AS name_b, (a.match_key <> b.match_key)::INTEGER AS edit_distance
FROM shortened a JOIN shortened b ON a.sponsor_id < b.sponsor_id AND abs(len(a.cuts) - len(b.cuts)) <= 1
WHERE list_contains(a.cuts, b.match_key) OR list_contains(b.cuts, a.match_key)
   OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.cuts, b.cuts)])
