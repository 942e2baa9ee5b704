-- The token objects of listing entries that are no placeholders, and whether each is malformed.
-- uses: listing_elements
WITH outcomes AS (
    SELECT page_id, position, (generate_subscripts(items, 1) - 1)::INTEGER AS outcome_index, unnest(items) AS token
    FROM (SELECT *, json_extract(entry, '$.tokens[*]') AS items FROM listing_elements)
),
plain AS (
    SELECT *, json_extract_string(token, '$.token_id') AS token_id,
           json_extract_string(token, '$.price') AS plain_price,
           nullif(json_extract_string(token, '$.winner'), '') AS plain_winner
    FROM outcomes
    WHERE json_extract(token, '$.token_id')::VARCHAR NOT IN ('null', '""', '0', '0.0')
)
SELECT page_id, position, token_id, json_extract_string(token, '$.outcome') AS outcome, outcome_index,
       CASE WHEN json_type(token, '$.price') = 'BOOLEAN' THEN (plain_price = 'true')::DOUBLE
            WHEN regexp_full_match(plain_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN try_cast(plain_price AS DOUBLE)
       END AS price,
       CASE WHEN json_type(token, '$.winner') = 'VARCHAR'
                THEN lower(trim(plain_winner, E' \t\r\n')) IN ('true', '1', 'yes')
            ELSE plain_winner NOT IN ('false', '0', '0.0', '[]', '{}')
       END AS winner,
       json_type(token, '$.outcome') NOT IN ('NULL', 'VARCHAR')
           OR (plain_price IS NOT NULL AND price IS NULL) AS malformed
FROM plain
