-- The nested fields of every record under plain names, with nothing cleaned.
SELECT record_id, fetched_at, study.hasResults AS has_results,
       p.identificationModule.nctId AS nct_id,
       p.identificationModule.briefTitle AS brief_title,
       p.identificationModule.officialTitle AS official_title,
       p.statusModule.overallStatus AS overall_status,
       p.statusModule.whyStopped AS why_stopped,
       p.statusModule.startDateStruct.date AS start_text,
       p.statusModule.completionDateStruct.date AS completion_text,
       p.statusModule.primaryCompletionDateStruct.date AS primary_completion_text,
       p.designModule.studyType AS study_type,
       coalesce(p.designModule.phases, []) AS phases,
       p.designModule.enrollmentInfo.count AS enrollment_count,
       coalesce(p.armsInterventionsModule.interventions, []) AS interventions,
       p.sponsorCollaboratorsModule.leadSponsor AS lead_sponsor,
       coalesce(p.sponsorCollaboratorsModule.collaborators, []) AS collaborators,
       coalesce(p.conditionsModule.conditions, []) AS condition_list,
       coalesce(p.contactsLocationsModule.locations, []) AS sites
FROM (SELECT *, study.protocolSection AS p FROM studies)
