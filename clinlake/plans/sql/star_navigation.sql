WITH enc AS (SELECT resource_id, status FROM @CURRENT(encounter)),
cond AS @CURRENT(condition),
codes AS (SELECT row_number() OVER (ORDER BY code_system ASC NULLS FIRST, code ASC NULLS FIRST, code_display ASC NULLS FIRST) AS sk,
                 code_system, code, code_display
          FROM (SELECT DISTINCT code_system, code, code_display FROM cond WHERE code IS NOT NULL))
SELECT 'condition' AS fact, c.resource_id AS fact_id, c.encounter_id, enc.status AS encounter_status,
       codes.sk AS condition_code_sk
FROM cond c
LEFT JOIN enc ON enc.resource_id = c.encounter_id
LEFT JOIN codes ON codes.code_system IS NOT DISTINCT FROM c.code_system AND codes.code = c.code
                 AND codes.code_display IS NOT DISTINCT FROM c.code_display
UNION ALL
SELECT 'observation', o.resource_id, o.encounter_id, enc.status, CAST(NULL AS BIGINT)
FROM @CURRENT(observation) o LEFT JOIN enc ON enc.resource_id = o.encounter_id
