-- Digest of each trimmed Patient row over its non-lineage columns.
SELECT resource_id, extraction_timestamp, @HASH(patient) AS version_hash FROM @TRIMMED_ALL(patient)
