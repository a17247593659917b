WITH s AS (
@INCLUDE(patient_summary)
)
SELECT row_number() OVER (ORDER BY observation_count DESC, patient_id ASC) AS rank, patient_id, full_name,
       observation_count
FROM s
ORDER BY observation_count DESC, patient_id ASC
LIMIT 10
