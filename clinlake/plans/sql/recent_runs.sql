WITH r AS (
  SELECT log_file, line_no,
         json_extract_string(line, '$.resource') AS resource,
         json_extract_string(line, '$.run_id') AS run_id,
         CAST(coalesce(json_extract(line, '$.raw_pages'), json_extract(line, '$.pages')) AS BIGINT) AS pages,
         CAST(coalesce(json_extract(line, '$.raw_entries'), json_extract(line, '$.entries')) AS BIGINT) AS entries,
         @INSTANT(json_extract_string(line, '$.saved_timestamp')) AS saved_timestamp
  FROM run_log_lines
  WHERE ends_with(log_file, 'ingestion_log.jsonl') AND length(trim(line, @WS)) > 0
)
SELECT row_number() OVER (ORDER BY saved_timestamp DESC NULLS LAST, log_file, line_no) AS position,
       log_file, line_no, resource, run_id, pages, entries, saved_timestamp
FROM r
