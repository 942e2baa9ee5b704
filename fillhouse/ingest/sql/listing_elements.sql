-- The elements of each listing page's data list.
SELECT page_id, fetched_at, (generate_subscripts(items, 1) - 1)::INTEGER AS position, unnest(items) AS entry
FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$.data[*]') AS items FROM clob_pages)
