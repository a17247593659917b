SELECT json_extract_string(r, '$.id') AS resource_id, 'Condition' AS resource_type,
       json_extract_string(r, '$.meta.versionId') AS resource_version_id,
       json_extract_string(r, '$.meta.lastUpdated') AS fhir_last_updated,
       json_extract_string(r, '$.clinicalStatus.coding[0].code') AS clinical_status,
       json_extract_string(r, '$.verificationStatus.coding[0].code') AS verification_status,
       json_extract_string(r, '$.code.coding[0].system') AS code_system,
       json_extract_string(r, '$.code.coding[0].code') AS code,
       coalesce(nullif(json_extract_string(r, '$.code.coding[0].display'), ''), json_extract_string(r, '$.code.text')) AS code_display,
       nullif(regexp_extract(json_extract_string(r, '$.subject.reference'), '([^/]*)$', 1), '') AS patient_id,
       json_extract_string(r, '$.subject.reference') AS patient_reference,
       nullif(regexp_extract(json_extract_string(r, '$.encounter.reference'), '([^/]*)$', 1), '') AS encounter_id,
       json_extract_string(r, '$.encounter.reference') AS encounter_reference,
       coalesce(nullif(json_extract_string(r, '$.onsetDateTime'), ''), json_extract_string(r, '$.onsetPeriod.start')) AS onset_datetime,
       json_extract_string(r, '$.recordedDate') AS recorded_date
FROM @RESOURCES
WHERE resource = 'Condition' AND json_extract_string(r, '$.resourceType') = 'Condition'
  AND json_extract_string(r, '$.id') <> ''
