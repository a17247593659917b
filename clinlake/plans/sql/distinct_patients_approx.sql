SELECT CAST(count(DISTINCT trim(patient_id, @WS)) AS DOUBLE) AS approx_patients FROM bronze_observation
