-- Patient entries of Patient searches with a non-empty id, one row each.
WITH x AS (
  SELECT r,
         coalesce(array_to_string(list_filter(json_extract_string(r, '$.name[0].given[*]'), lambda v: v IS NOT NULL), ' '), '') AS given,
         json_extract_string(r, '$.name[0].family') AS family
  FROM @RESOURCES
  WHERE resource = 'Patient' AND json_extract_string(r, '$.resourceType') = 'Patient'
    AND json_extract_string(r, '$.id') <> ''
)
SELECT json_extract_string(r, '$.id') AS resource_id, 'Patient' AS resource_type,
       json_extract_string(r, '$.meta.versionId') AS resource_version_id,
       json_extract_string(r, '$.meta.lastUpdated') AS fhir_last_updated,
       CASE WHEN json_type(r, '$.active') = 'BOOLEAN' THEN CAST(json_extract_string(r, '$.active') AS BOOLEAN) END AS active,
       json_extract_string(r, '$.gender') AS gender,
       json_extract_string(r, '$.birthDate') AS birth_date,
       family AS family_name, given AS given_name,
       nullif(trim(concat_ws(' ', nullif(given, ''), nullif(family, '')), @WS), '') AS full_name,
       json_extract_string(r, '$.telecom[0].value') AS phone,
       json_extract_string(r, '$.address[0].city') AS city,
       json_extract_string(r, '$.address[0].state') AS state,
       json_extract_string(r, '$.address[0].country') AS country,
       json_extract_string(r, '$.address[0].postalCode') AS postal_code
FROM x
