-- Rows updated on or after the UTC date three days before the newest extraction.
SELECT resource_id, resource_version_id, fhir_last_updated, extraction_timestamp
FROM bronze_observation
WHERE @INSTANT(fhir_last_updated) IS NOT NULL
  AND CAST(@INSTANT(fhir_last_updated) AS DATE) >=
      (SELECT CAST(max(@INSTANT(extraction_timestamp)) AS DATE) - 3 FROM bronze_observation)
