-- Latest current observation per patient and code; unreadable times lose,
-- ties go to the greater observation id.
SELECT patient_id, code, observation_id, effective_datetime, value, value_unit, value_type
FROM (
  SELECT patient_id, code, resource_id AS observation_id, effective_datetime, value, value_unit, value_type,
         row_number() OVER (PARTITION BY patient_id, code
                            ORDER BY @INSTANT(effective_datetime) DESC NULLS LAST, resource_id DESC) AS rn
  FROM @CURRENT(observation)
  WHERE patient_id IS NOT NULL AND code IS NOT NULL
)
WHERE rn = 1
