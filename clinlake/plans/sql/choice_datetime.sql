SELECT json_extract_string(r, '$.id') AS resource_id,
       json_extract_string(r, '$.resourceType') AS resource_type,
       CASE WHEN json_extract_string(r, '$.resourceType') = 'Observation'
            THEN coalesce(nullif(json_extract_string(r, '$.effectiveDateTime'), ''), json_extract_string(r, '$.effectivePeriod.start'))
            ELSE coalesce(nullif(json_extract_string(r, '$.onsetDateTime'), ''), json_extract_string(r, '$.onsetPeriod.start')) END AS "when"
FROM @RESOURCES
WHERE json_extract_string(r, '$.resourceType') IN ('Observation', 'Condition')
