-- Rows, columns in table order and current rows (all rows: Bronze has no flag).
SELECT 'bronze_patient' AS table_name, count(*) AS rows, ['resource_id', 'resource_type', 'resource_version_id', 'fhir_last_updated', 'active', 'gender', 'birth_date', 'family_name', 'given_name', 'full_name', 'phone', 'city', 'state', 'country', 'postal_code', 'raw_json', 'extraction_timestamp', 'api_url_or_params', 'api_call_timestamp', 'saved_timestamp', 'load_timestamp'] AS columns, count(*) AS current_rows FROM bronze_patient
UNION ALL
SELECT 'bronze_encounter' AS table_name, count(*) AS rows, ['resource_id', 'resource_type', 'resource_version_id', 'fhir_last_updated', 'status', 'class_code', 'type_system', 'type_code', 'type_display', 'patient_id', 'patient_reference', 'period_start', 'period_end', 'raw_json', 'extraction_timestamp', 'api_url_or_params', 'api_call_timestamp', 'saved_timestamp', 'load_timestamp'] AS columns, count(*) AS current_rows FROM bronze_encounter
UNION ALL
SELECT 'bronze_observation' AS table_name, count(*) AS rows, ['resource_id', 'resource_type', 'resource_version_id', 'fhir_last_updated', 'status', 'code_system', 'code', 'code_display', 'patient_id', 'patient_reference', 'encounter_id', 'encounter_reference', 'effective_datetime', 'value', 'value_unit', 'value_type', 'raw_json', 'extraction_timestamp', 'api_url_or_params', 'api_call_timestamp', 'saved_timestamp', 'load_timestamp'] AS columns, count(*) AS current_rows FROM bronze_observation
UNION ALL
SELECT 'bronze_condition' AS table_name, count(*) AS rows, ['resource_id', 'resource_type', 'resource_version_id', 'fhir_last_updated', 'clinical_status', 'verification_status', 'code_system', 'code', 'code_display', 'patient_id', 'patient_reference', 'encounter_id', 'encounter_reference', 'onset_datetime', 'recorded_date', 'raw_json', 'extraction_timestamp', 'api_url_or_params', 'api_call_timestamp', 'saved_timestamp', 'load_timestamp'] AS columns, count(*) AS current_rows FROM bronze_condition
