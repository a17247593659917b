-- The newest run's Observation ids against the history of all earlier runs.
WITH h AS @CURRENT_BEFORE_NEWEST(observation),
b AS (SELECT *, @HASH(observation) AS version_hash FROM @LATEST_OF_NEWEST(observation))
SELECT b.resource_id,
       CASE WHEN h.resource_id IS NULL THEN 'new'
            WHEN b.version_hash IS DISTINCT FROM h.version_hash THEN 'changed' ELSE 'unchanged' END AS change
FROM b LEFT JOIN h ON h.resource_id = b.resource_id
