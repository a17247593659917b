-- One row per entry of every distinct JSON page, with the entry as compact
-- JSON text and its resource's stated type and id.
SELECT page_path, run_id, resource, page_no, CAST(entry_no AS INTEGER) AS entry_no,
       json_extract_string(r, '$.resourceType') AS stated_type,
       json_extract_string(r, '$.id') AS resource_id,
       CAST(entry AS VARCHAR) AS entry
FROM @RESOURCES
