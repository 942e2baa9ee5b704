-- Hourly candles per token.
-- uses: fill_terms
SELECT token_id, time_bucket(INTERVAL 1 HOUR, block_time) AS bucket,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
       sum(size)::DOUBLE / 1e6 AS volume_shares, sum(usd)::DOUBLE / 1e6 AS volume_usd
FROM fill_terms
WHERE size > 0
GROUP BY ALL
