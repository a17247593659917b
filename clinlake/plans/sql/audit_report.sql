-- Versions per resource type over the history replayed from its Bronze runs.
SELECT 'Patient' AS resource, count(*) AS total_versions, count(*) FILTER (WHERE is_current) AS current_rows,
       count(*) FILTER (WHERE NOT is_current) AS historical_rows FROM @REPLAY(patient)
UNION ALL
SELECT 'Encounter', count(*), count(*) FILTER (WHERE is_current), count(*) FILTER (WHERE NOT is_current) FROM @REPLAY(encounter)
UNION ALL
SELECT 'Observation', count(*), count(*) FILTER (WHERE is_current), count(*) FILTER (WHERE NOT is_current) FROM @REPLAY(observation)
UNION ALL
SELECT 'Condition', count(*), count(*) FILTER (WHERE is_current), count(*) FILTER (WHERE NOT is_current) FROM @REPLAY(condition)
