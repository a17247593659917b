SELECT json_extract_string(r, '$.id') AS resource_id,
       json_extract_string(r, '$.code.coding[0].system') AS system,
       json_extract_string(r, '$.code.coding[0].code') AS code,
       coalesce(nullif(json_extract_string(r, '$.code.coding[0].display'), ''), json_extract_string(r, '$.code.text')) AS display
FROM @RESOURCES
WHERE json_extract_string(r, '$.resourceType') IN ('Observation', 'Condition')
