-- needs: study_fields
SELECT DISTINCT request_id, record_id, nct_id,
       (epoch_us(fetched_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
FROM study_fields JOIN removals ON entity = 'trial' AND entity_key = nct_id
WHERE nct_id <> '' AND epoch_us(fetched_at) - epoch_us(requested_at) BETWEEN 0 AND 720::BIGINT * 3600 * 1000000
