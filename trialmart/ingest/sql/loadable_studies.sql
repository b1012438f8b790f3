-- needs: well_formed_studies as studies, storable_records
-- The page elements that a load accepts, decoded like the rows of `studies`.
SELECT * FROM storable_records
