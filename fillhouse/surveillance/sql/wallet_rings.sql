-- Everything that each address can reach through returned lots.
-- uses: fill_terms
WITH RECURSIVE links AS (
    SELECT DISTINCT f.seller AS address, f.buyer AS other
    FROM fill_terms f
    JOIN fill_terms r ON r.token_id = f.token_id AND r.size = f.size AND r.buyer = f.seller AND r.seller = f.buyer
    WHERE f.size > 0 AND f.maker <> f.taker
),
reach(address, other) AS (
    SELECT address, address FROM links
    UNION
    SELECT r.address, l.other FROM reach r JOIN links l ON l.address = r.other
)
SELECT address, min(other) AS ring_id, count(DISTINCT other) AS ring_size,
       (SELECT count(*) FROM links l WHERE l.address = reach.address) AS links
FROM reach
GROUP BY address
