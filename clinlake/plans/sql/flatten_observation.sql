-- Observation entries of Observation searches with a non-empty id.
WITH o AS (
  SELECT r, json_keys(r) AS k FROM @RESOURCES
  WHERE resource = 'Observation' AND json_extract_string(r, '$.resourceType') = 'Observation'
    AND json_extract_string(r, '$.id') <> ''
)
SELECT json_extract_string(r, '$.id') AS resource_id, 'Observation' AS resource_type,
       json_extract_string(r, '$.meta.versionId') AS resource_version_id,
       json_extract_string(r, '$.meta.lastUpdated') AS fhir_last_updated,
       json_extract_string(r, '$.status') AS status,
       json_extract_string(r, '$.code.coding[0].system') AS code_system,
       json_extract_string(r, '$.code.coding[0].code') AS code,
       coalesce(nullif(json_extract_string(r, '$.code.coding[0].display'), ''), json_extract_string(r, '$.code.text')) AS code_display,
       nullif(regexp_extract(json_extract_string(r, '$.subject.reference'), '([^/]*)$', 1), '') AS patient_id,
       json_extract_string(r, '$.subject.reference') AS patient_reference,
       nullif(regexp_extract(json_extract_string(r, '$.encounter.reference'), '([^/]*)$', 1), '') AS encounter_id,
       json_extract_string(r, '$.encounter.reference') AS encounter_reference,
       coalesce(nullif(json_extract_string(r, '$.effectiveDateTime'), ''), json_extract_string(r, '$.effectivePeriod.start')) AS effective_datetime,
       CASE WHEN list_contains(k, 'valueQuantity') THEN json_extract_string(r, '$.valueQuantity.value')
            WHEN list_contains(k, 'valueString') THEN json_extract_string(r, '$.valueString')
            WHEN list_contains(k, 'valueCodeableConcept') THEN coalesce(
                 nullif(coalesce(nullif(json_extract_string(r, '$.valueCodeableConcept.coding[0].display'), ''),
                                 json_extract_string(r, '$.valueCodeableConcept.text')), ''),
                 json_extract_string(r, '$.valueCodeableConcept.coding[0].code'))
            WHEN list_contains(k, 'valueBoolean') THEN CASE lower(json_extract_string(r, '$.valueBoolean'))
                 WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE json_extract_string(r, '$.valueBoolean') END
            WHEN list_contains(k, 'valueInteger') THEN json_extract_string(r, '$.valueInteger') END AS value,
       CASE WHEN list_contains(k, 'valueQuantity') THEN json_extract_string(r, '$.valueQuantity.unit') END AS value_unit,
       CASE WHEN list_contains(k, 'valueQuantity') THEN 'Quantity'
            WHEN list_contains(k, 'valueString') THEN 'String'
            WHEN list_contains(k, 'valueCodeableConcept') THEN 'CodeableConcept'
            WHEN list_contains(k, 'valueBoolean') THEN 'Boolean'
            WHEN list_contains(k, 'valueInteger') THEN 'Integer' END AS value_type
FROM o
