-- The newest Observation run merged into the history of all earlier runs,
-- at the batch's newest save time (at least one second after the cutoff).
WITH h AS @CURRENT_BEFORE_NEWEST(observation),
b AS (SELECT *, @HASH(observation) AS version_hash FROM @LATEST_OF_NEWEST(observation)),
a AS (
  SELECT CASE WHEN max(@INSTANT(saved_timestamp)) > @NEWEST_EXTRACTION(observation) THEN max(@INSTANT(saved_timestamp))
              ELSE @NEWEST_EXTRACTION(observation) + INTERVAL 1 SECOND END AS as_of
  FROM @LATEST_OF_NEWEST(observation)
),
j AS (SELECT b.resource_id AS bk, b.version_hash AS bh FROM b)
SELECT h.resource_id, h.resource_type, h.resource_version_id, h.fhir_last_updated, h.status, h.code_system, h.code, h.code_display, h.patient_id, h.patient_reference, h.encounter_id, h.encounter_reference, h.effective_datetime, h.value, h.value_unit, h.value_type, h.raw_json, h.extraction_timestamp, h.api_url_or_params, h.api_call_timestamp, h.saved_timestamp, h.load_timestamp, h.version_hash, h.effective_from,
       CASE WHEN j.bk IS NOT NULL AND j.bh IS DISTINCT FROM h.version_hash THEN (SELECT as_of FROM a) ELSE h.effective_to END AS effective_to,
       CASE WHEN j.bk IS NOT NULL AND j.bh IS DISTINCT FROM h.version_hash THEN false ELSE h.is_current END AS is_current
FROM h LEFT JOIN j ON j.bk = h.resource_id
UNION ALL
SELECT b.resource_id, b.resource_type, b.resource_version_id, b.fhir_last_updated, b.status, b.code_system, b.code, b.code_display, b.patient_id, b.patient_reference, b.encounter_id, b.encounter_reference, b.effective_datetime, b.value, b.value_unit, b.value_type, b.raw_json, b.extraction_timestamp, b.api_url_or_params, b.api_call_timestamp, b.saved_timestamp, b.load_timestamp, b.version_hash, (SELECT as_of FROM a) AS effective_from, CAST(NULL AS TIMESTAMP) AS effective_to, true AS is_current
FROM b LEFT JOIN h ON h.resource_id = b.resource_id
WHERE h.resource_id IS NULL OR b.version_hash IS DISTINCT FROM h.version_hash
