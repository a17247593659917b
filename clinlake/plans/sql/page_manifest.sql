-- Per distinct JSON page: first link whose relation is next, entry count and
-- declared total.
SELECT page_path, run_id, resource, page_no,
       json_extract_string(list_filter(json_extract(bundle, '$.link[*]'),
                                       lambda l: json_extract_string(l, '$.relation') = 'next')[1], '$.url') AS next_url,
       coalesce(json_array_length(bundle, '$.entry'), 0) AS entries,
       CAST(json_extract(bundle, '$.total') AS BIGINT) AS declared_total
FROM @PAGES
WHERE NOT ends_with(lower(page_path), '.xml')
