-- The address with the most fills as maker plus fills as taker.
-- uses: fill_legs
SELECT address FROM fill_legs GROUP BY address ORDER BY count(*) DESC, address LIMIT 1
