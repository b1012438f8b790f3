WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, sha256('7:' || doc_id) AS digest,
           regexp_extract_all(coalesce(text, ''), '[^\n]*\n|[^\n]+') AS lines
    FROM documents
),
drawn AS (
    SELECT *, len(lines) AS n,
           ('0x' || digest[1:8])::BIGINT % (len(lines) + 1) AS cut_a,
           ('0x' || digest[9:16])::BIGINT % (len(lines) + 1) AS cut_b,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
                WHEN ('0x' || digest[25:32])::BIGINT % 100 < 50 THEN 'spm'
                ELSE 'psm' END AS form
    FROM texts
),
parts AS (
    SELECT *, coalesce(array_to_string(lines[1:least(cut_a, cut_b)], ''), '') AS prefix,
           coalesce(array_to_string(lines[least(cut_a, cut_b) + 1:greatest(cut_a, cut_b)], ''), '') AS middle,
           coalesce(array_to_string(lines[greatest(cut_a, cut_b) + 1:n], ''), '') AS suffix
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM parts
