-- Daily candles per token, a quiet day repeating the last close.
-- uses: price_ticks
WITH traded AS (
    SELECT token_id, block_time::DATE AS day, arg_min(price, place) AS open, max(price) AS high,
           min(price) AS low, arg_max(price, place) AS close, count(*) AS fills, sum(usd)::DOUBLE / 1e6 AS usd
    FROM price_ticks
    GROUP BY ALL
),
calendar AS (
    SELECT token_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM traded
    GROUP BY token_id
)
SELECT c.token_id, c.day, if(t.day = c.day, t.open, t.close) AS open, if(t.day = c.day, t.high, t.close) AS high,
       if(t.day = c.day, t.low, t.close) AS low, t.close, if(t.day = c.day, t.fills, 0) AS fills,
       if(t.day = c.day, t.usd, 0) AS volume_usd
FROM calendar c ASOF JOIN traded t ON t.token_id = c.token_id AND t.day <= c.day
