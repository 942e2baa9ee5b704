-- The elements of each look-up answer's list, whichever envelope it has.
WITH documents AS (SELECT response_id, if(json_valid(body), body, NULL) AS document FROM gamma_responses),
lists AS (
    SELECT response_id, CASE
        WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
        WHEN json_type(document, '$.markets') = 'ARRAY' THEN json_extract(document, '$.markets[*]')
        ELSE json_extract(document, '$.data[*]')
    END AS items
    FROM documents
)
SELECT response_id, (generate_subscripts(items, 1) - 1)::INTEGER AS position, unnest(items) AS entry FROM lists
