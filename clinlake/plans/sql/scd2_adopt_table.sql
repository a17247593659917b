-- Latest Patient rows given history columns with an empty digest.
SELECT *, '' AS version_hash,
       (SELECT coalesce(max(@INSTANT(extraction_timestamp)), TIMESTAMP '1970-01-01') FROM bronze_patient) AS effective_from,
       CAST(NULL AS TIMESTAMP) AS effective_to, true AS is_current
FROM @LATEST(patient)
