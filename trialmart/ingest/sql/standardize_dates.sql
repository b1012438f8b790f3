-- needs: study_fields
WITH texts AS (
    SELECT record_id, unnest(['start', 'completion', 'primary_completion']) AS date_field,
           unnest([start_text, completion_text, primary_completion_text]) AS raw_text
    FROM study_fields
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(raw_text, '\d{4}(-\d\d?(-(\d\d?| \d))?)?') AND raw_text NOT LIKE '0000%'
                   THEN try_strptime(replace(raw_text, ' ', ''), ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE
              END AS parsed_date
    FROM texts
)
SELECT *, CASE WHEN coalesce(raw_text, '') = '' THEN 'missing'
               WHEN parsed_date IS NULL THEN 'invalid'
               ELSE ['year', 'month', 'day'][len(string_split(raw_text, '-'))]
          END AS date_precision
FROM parsed
