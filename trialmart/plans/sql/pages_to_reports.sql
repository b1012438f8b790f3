-- needs: loadable_studies as studies, table_trials as trials, table_sponsors as sponsors
-- needs: table_trial_sponsors as trial_sponsors, class_completion
SELECT * FROM class_completion
