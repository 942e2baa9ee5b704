-- The 25 markets with the most dollars.
-- uses: fills_in_context
SELECT question, market_slug, sum(usd)::DOUBLE / 1e6 AS volume_usd, count(*) AS fills,
       min(block_time) AS first_trade, max(block_time) AS last_trade
FROM fills_in_context
WHERE question IS NOT NULL
GROUP BY ALL
ORDER BY sum(usd) DESC, question, market_slug NULLS LAST
LIMIT 25
