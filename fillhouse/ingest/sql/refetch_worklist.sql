-- The listing pages and look-up answers whose body is missing or no complete JSON.
WITH bodies AS (
    SELECT 'clob' AS source, page_id AS body_id, fetched_at, crawl_id, request_cursor, body FROM clob_pages
    UNION ALL
    SELECT 'gamma', response_id, fetched_at, NULL, NULL, body FROM gamma_responses
)
SELECT * EXCLUDE (body), CASE
    WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*null[ \t\r\n]*') THEN 'missing'
    WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
    WHEN regexp_matches(body, '^[ \t\r\n]*[\[{]') THEN 'broken'
    ELSE 'not_json'
END AS problem
FROM bodies
WHERE problem = 'missing' OR NOT json_valid(body)
