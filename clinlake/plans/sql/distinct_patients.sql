SELECT count(DISTINCT resource_id) AS patients FROM @CURRENT(patient)
