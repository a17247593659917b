SELECT json_extract_string(r, '$.id') AS resource_id, 'Encounter' AS resource_type,
       json_extract_string(r, '$.meta.versionId') AS resource_version_id,
       json_extract_string(r, '$.meta.lastUpdated') AS fhir_last_updated,
       json_extract_string(r, '$.status') AS status,
       json_extract_string(r, '$.class.code') AS class_code,
       json_extract_string(r, '$.type[0].coding[0].system') AS type_system,
       json_extract_string(r, '$.type[0].coding[0].code') AS type_code,
       coalesce(nullif(json_extract_string(r, '$.type[0].coding[0].display'), ''), json_extract_string(r, '$.type[0].text')) AS type_display,
       nullif(regexp_extract(json_extract_string(r, '$.subject.reference'), '([^/]*)$', 1), '') AS patient_id,
       json_extract_string(r, '$.subject.reference') AS patient_reference,
       json_extract_string(r, '$.period.start') AS period_start,
       json_extract_string(r, '$.period.end') AS period_end
FROM @RESOURCES
WHERE resource = 'Encounter' AND json_extract_string(r, '$.resourceType') = 'Encounter'
  AND json_extract_string(r, '$.id') <> ''
