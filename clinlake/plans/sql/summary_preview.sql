WITH s AS (
@INCLUDE(patient_summary)
)
SELECT * FROM s ORDER BY patient_id LIMIT 20
