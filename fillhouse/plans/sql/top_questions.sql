-- The ten questions with the most dollars.
-- uses: fills_in_context
SELECT question, sum(usd)::DOUBLE / 1e6 AS volume
FROM fills_in_context
GROUP BY question
ORDER BY sum(usd) DESC, question NULLS LAST
LIMIT 10
