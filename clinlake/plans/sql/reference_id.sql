SELECT resource_id, patient_reference AS reference,
       nullif(CASE WHEN patient_reference IS NULL THEN NULL ELSE regexp_extract(patient_reference, '([^/]*)$', 1) END, '')
         AS referenced_id
FROM (SELECT resource_id, patient_reference FROM bronze_observation
      UNION ALL SELECT resource_id, patient_reference FROM bronze_condition
      UNION ALL SELECT resource_id, patient_reference FROM bronze_encounter)
