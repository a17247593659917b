SELECT json_extract_string(r, '$.id') AS resource_id,
       json_extract_string(r, '$.clinicalStatus.coding[0].code') AS clinical_status,
       json_extract_string(r, '$.verificationStatus.coding[0].code') AS verification_status
FROM @RESOURCES
WHERE json_extract_string(r, '$.resourceType') = 'Condition'
