-- Fills, dollars and traded tokens per day.
-- uses: fill_terms
SELECT block_time::DATE::TIMESTAMP AS day, count(*) AS fills, sum(usd)::DOUBLE / 1e6 AS volume_usd,
       count(DISTINCT token_id) AS active_tokens
FROM fill_terms
WHERE block_timestamp IS NOT NULL
GROUP BY ALL
