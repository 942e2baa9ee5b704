-- Fills reached from the busiest address's sales through resales in later blocks.
-- uses: busiest_address
WITH RECURSIVE traced(place, token_id, buyer, block_number) AS (
    SELECT place, token_id, buyer, block_number FROM fill_terms WHERE size > 0 AND seller IN (FROM busiest_address)
    UNION
    SELECT f.place, f.token_id, f.buyer, f.block_number
    FROM traced t
    JOIN fill_terms f ON f.token_id = t.token_id AND f.seller = t.buyer AND f.block_number > t.block_number
    WHERE f.size > 0
)
SELECT token_id, buyer AS address, min(block_number) AS first_block, count(*) AS traced_fills
FROM traced
WHERE buyer NOT IN (FROM busiest_address)
GROUP BY ALL
