-- The 50 addresses with the most dollars.
-- uses: fill_legs
SELECT address, count(*) AS fills, sum(usd)::DOUBLE / 1e6 AS volume_usd
FROM fill_legs
GROUP BY address
ORDER BY sum(usd) DESC, address
LIMIT 50
