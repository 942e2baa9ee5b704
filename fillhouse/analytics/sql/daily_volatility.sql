-- Price moves from fill to fill per token and day.
-- uses: price_ticks
SELECT token_id, block_time::DATE AS day, count(*) AS moves, sqrt(sum(step ** 2)) AS volatility,
       max(abs(step)) AS largest_move
FROM (SELECT *, price - lag(price) OVER (PARTITION BY token_id ORDER BY tick) AS step FROM price_ticks)
WHERE step IS NOT NULL
GROUP BY ALL
