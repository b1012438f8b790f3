-- needs: page_elements
-- The page elements whose JSON types fit the study schema, decoded like the rows of `studies`.
WITH typed AS (
    SELECT *, json_extract(element, '$.protocolSection') AS p,
           list_concat(
               json_type(p, ['$', '$.identificationModule', '$.statusModule', '$.statusModule.startDateStruct',
                             '$.statusModule.completionDateStruct', '$.statusModule.primaryCompletionDateStruct',
                             '$.designModule', '$.designModule.enrollmentInfo', '$.armsInterventionsModule',
                             '$.sponsorCollaboratorsModule', '$.sponsorCollaboratorsModule.leadSponsor',
                             '$.conditionsModule', '$.contactsLocationsModule']),
               json_type(p, '$.armsInterventionsModule.interventions[*]'),
               json_type(p, '$.sponsorCollaboratorsModule.collaborators[*]'),
               json_type(p, '$.contactsLocationsModule.locations[*]')) AS object_types,
           json_type(p, ['$.designModule.phases', '$.armsInterventionsModule.interventions',
                         '$.sponsorCollaboratorsModule.collaborators', '$.conditionsModule.conditions',
                         '$.contactsLocationsModule.locations']) AS list_types,
           json_extract(p, '$.designModule.enrollmentInfo.count') AS enrollment
    FROM page_elements WHERE json_type(element) = 'OBJECT'
)
SELECT record_id, NULL::TIMESTAMPTZ AS fetched_at, json_exists(element, '$.hasResults') AS states_results,
       json_transform(element, '{"hasResults": "BOOLEAN", "protocolSection": {
           "identificationModule": {"nctId": "TEXT", "briefTitle": "TEXT", "officialTitle": "TEXT"},
           "statusModule": {"overallStatus": "TEXT", "whyStopped": "TEXT", "startDateStruct": {"date": "TEXT"},
               "completionDateStruct": {"date": "TEXT"}, "primaryCompletionDateStruct": {"date": "TEXT"}},
           "designModule": {"studyType": "TEXT", "phases": ["TEXT"], "enrollmentInfo": {"count": "INTEGER"}},
           "armsInterventionsModule": {"interventions": [{"type": "TEXT", "name": "TEXT"}]},
           "sponsorCollaboratorsModule": {"leadSponsor": {"name": "TEXT", "class": "TEXT"},
               "collaborators": [{"name": "TEXT", "class": "TEXT"}]},
           "conditionsModule": {"conditions": ["TEXT"]},
           "contactsLocationsModule": {"locations": [
               {"facility": "TEXT", "city": "TEXT", "state": "TEXT", "country": "TEXT", "status": "TEXT"}]}}}') AS study
FROM typed
WHERE coalesce(len([t FOR t IN object_types IF t NOT IN ('OBJECT', 'NULL')]), 0) = 0
  AND coalesce(len([t FOR t IN list_types IF t NOT IN ('ARRAY', 'NULL')]), 0) = 0
  AND coalesce(json_type(element, '$.hasResults'), 'NULL') IN ('BOOLEAN', 'NULL')
  AND (coalesce(json_type(enrollment), 'NULL') = 'NULL'
       OR (json_type(enrollment) IN ('BIGINT', 'UBIGINT') AND try_cast(enrollment AS INTEGER) IS NOT NULL))
