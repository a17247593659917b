-- Row counts of the six Gold outputs built from the current rows.
SELECT 'dim_patient' AS output, count(*) AS rows FROM @CURRENT(patient)
UNION ALL SELECT 'dim_condition_code', count(*) FROM (SELECT DISTINCT code_system, code, code_display FROM @CURRENT(condition) WHERE code IS NOT NULL)
UNION ALL SELECT 'fact_encounter', count(*) FROM @CURRENT(encounter)
UNION ALL SELECT 'fact_observation', count(*) FROM @CURRENT(observation)
UNION ALL SELECT 'fact_condition', count(*) FROM @CURRENT(condition)
UNION ALL SELECT 'patient_summary', count(*) FROM @CURRENT(patient)
