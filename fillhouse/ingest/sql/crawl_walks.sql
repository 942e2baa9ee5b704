-- Each crawl followed page by page from the first cursor.
WITH RECURSIVE pages AS (
    SELECT crawl_id, request_cursor, if(json_valid(body), body, NULL) AS document,
           coalesce(len(json_extract(document, '$.data[*]')), 0) AS listed,
           if(json_type(document, '$.next_cursor') = 'VARCHAR', document ->> '$.next_cursor', '') AS next_cursor
    FROM clob_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY crawl_id, request_cursor)
),
walk(crawl_id, at_cursor, met, pages, entries, stop_reason) AS (
    SELECT DISTINCT crawl_id, 'MA==', []::VARCHAR[], 0::BIGINT, 0::BIGINT, NULL::VARCHAR FROM clob_pages
    UNION ALL
    SELECT w.crawl_id, p.next_cursor, list_append(w.met, p.next_cursor),
           w.pages + if(p.listed > 0, 1, 0), w.entries + coalesce(p.listed, 0),
           CASE WHEN p.crawl_id IS NULL THEN 'missing_page'
                WHEN p.listed = 0 THEN 'empty_page'
                WHEN p.next_cursor = '' THEN 'no_cursor'
                WHEN p.next_cursor = 'LTE=' THEN 'last_page'
                WHEN list_contains(w.met, p.next_cursor) THEN 'stuck'
           END
    FROM walk w LEFT JOIN pages p ON p.crawl_id = w.crawl_id AND p.request_cursor = w.at_cursor
    WHERE w.stop_reason IS NULL
)
SELECT crawl_id, pages, entries, stop_reason FROM walk WHERE stop_reason IS NOT NULL
