WITH s AS (
@INCLUDE(patient_summary)
)
SELECT 'gender' AS dimension, gender AS dim_value, count(*) AS patients, sum(encounter_count) AS encounters,
       sum(observation_count) AS observations, sum(condition_count) AS conditions
FROM s GROUP BY gender
UNION ALL
SELECT 'state', state, count(*), sum(encounter_count), sum(observation_count), sum(condition_count)
FROM s GROUP BY state
