-- Average price of the 25 outcomes with the most dollars.
-- uses: fills_in_context
SELECT question, outcome, sum(usd)::DOUBLE / sum(size)::DOUBLE AS vwap, sum(usd)::DOUBLE / 1e6 AS volume_usd
FROM fills_in_context
WHERE size > 0
GROUP BY ALL
ORDER BY sum(usd) DESC, question NULLS LAST, outcome NULLS LAST
LIMIT 25
