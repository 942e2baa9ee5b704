-- The 20 most traded tokens without metadata.
-- uses: fill_terms
SELECT token_id, count(*) AS fills, sum(usd)::DOUBLE / 1e6 AS volume_usd
FROM fill_terms ANTI JOIN tokens USING (token_id)
GROUP BY token_id
ORDER BY count(*) DESC, token_id
LIMIT 20
