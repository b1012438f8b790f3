-- needs: logged_requests
-- The lowest successful attempt of each page.
SELECT * FROM logged_requests WHERE succeeded
QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY attempt) = 1
