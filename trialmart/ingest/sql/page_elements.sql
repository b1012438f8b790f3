-- needs: listed_pages
-- Every element of every readable page, numbered in order of arrival.
SELECT *, row_number() OVER (ORDER BY file_name, study_no) AS record_id
FROM (SELECT file_name, generate_subscripts(elements, 1)::INTEGER AS study_no, unnest(elements) AS element
      FROM listed_pages)
