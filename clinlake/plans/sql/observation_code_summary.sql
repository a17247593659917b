-- Per code, display and unit over current observations: counts and the
-- statistics of quantity values that read as decimal numbers.
WITH o AS (
  SELECT code, code_display, value_unit, patient_id,
         CASE WHEN value_type = 'Quantity'
                   AND regexp_matches(trim(value), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN try_cast(trim(value) AS DOUBLE) END AS v
  FROM @CURRENT(observation)
)
SELECT code, code_display, value_unit, count(*) AS observations, count(DISTINCT patient_id) AS patients,
       count(v) AS numeric_values, min(v) AS min_value, avg(v) AS mean_value, max(v) AS max_value
FROM o
GROUP BY code, code_display, value_unit
