-- Given names joined by a space, family, and the full name.
WITH n AS (
  SELECT json_extract_string(r, '$.id') AS resource_id,
         coalesce(array_to_string(list_filter(json_extract_string(r, '$.name[0].given[*]'), lambda x: x IS NOT NULL), ' '), '') AS given_name,
         json_extract_string(r, '$.name[0].family') AS family_name
  FROM @RESOURCES
  WHERE json_extract_string(r, '$.resourceType') = 'Patient'
)
SELECT resource_id, given_name, family_name,
       nullif(concat_ws(' ', nullif(given_name, ''), nullif(family_name, '')), '') AS full_name
FROM n
