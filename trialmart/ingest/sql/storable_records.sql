-- needs: record_faults
SELECT * FROM studies ANTI JOIN record_faults USING (record_id)
