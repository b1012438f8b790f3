-- The files named like pages; `elements` is null for a bad page.
SELECT file_name, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS elements
FROM (SELECT file_name, try_cast(body AS JSON) AS document FROM page_files)
WHERE file_name GLOB 'page_*.json'
