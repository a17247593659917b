SELECT * FROM bronze_patient WHERE length(trim(resource_id, @WS)) > 0
