-- needs: study_fields
SELECT record_id, nct_id, brief_title, overall_status,
       coalesce(array_to_string(phases, '|'), '') AS phases,
       enrollment_count, start_text, lead_sponsor.name AS lead_name, lead_sponsor.class AS lead_class,
       coalesce(array_to_string([c.name FOR c IN collaborators], '|'), '') AS collaborator_names,
       coalesce(array_to_string(condition_list, '|'), '') AS condition_names,
       len(sites)::INTEGER AS site_entries,
       sites[1].facility AS first_facility, sites[1].city AS first_city, sites[1].country AS first_country
FROM study_fields
