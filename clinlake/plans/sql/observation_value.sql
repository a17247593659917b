-- The first value[x] key present decides the kind; a key holding null
-- still decides it and gives a null value.
WITH o AS (SELECT r, json_keys(r) AS k FROM @RESOURCES WHERE json_extract_string(r, '$.resourceType') = 'Observation')
SELECT json_extract_string(r, '$.id') AS resource_id,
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
