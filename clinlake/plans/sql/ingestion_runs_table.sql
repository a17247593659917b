-- Typed rows of the ingestion logs in either line layout; blank lines skipped.
WITH l AS (
  SELECT log_file, line_no, line FROM run_log_lines
  WHERE ends_with(log_file, 'ingestion_log.jsonl') AND length(trim(line, @WS)) > 0
)
SELECT log_file, line_no,
       json_extract_string(line, '$.resource') AS resource,
       json_extract_string(line, '$.run_id') AS run_id,
       CAST(coalesce(json_extract(line, '$.raw_pages'), json_extract(line, '$.pages')) AS BIGINT) AS pages,
       CAST(coalesce(json_extract(line, '$.raw_entries'), json_extract(line, '$.entries')) AS BIGINT) AS entries,
       CAST(json_extract(line, '$.bronze.rows') AS BIGINT) AS bronze_rows,
       @INSTANT(json_extract_string(line, '$.api_call_timestamp')) AS api_call_timestamp,
       @INSTANT(json_extract_string(line, '$.saved_timestamp')) AS saved_timestamp
FROM l
