-- Null-safe nested lookups over every entry's resource.
SELECT json_extract_string(r, '$.id') AS resource_id,
       json_extract_string(r, '$.meta.versionId') AS version_id,
       json_extract_string(r, '$.meta.lastUpdated') AS last_updated,
       json_extract_string(r, '$.name[0].family') AS first_family,
       json_extract_string(r, '$.address[0].city') AS first_city
FROM @RESOURCES
