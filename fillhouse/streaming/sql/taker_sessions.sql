-- Each taker's fills, cut wherever more than 1,800 seconds pass.
-- uses: fill_terms
WITH pauses AS (
    SELECT *, block_timestamp - lag(block_timestamp) OVER (PARTITION BY taker ORDER BY block_timestamp, place) AS pause
    FROM fill_terms
    WHERE block_timestamp IS NOT NULL
)
SELECT taker, min(block_time) AS session_start, max(block_time) AS session_end, count(*) AS fills,
       sum(usd)::DOUBLE / 1e6 AS volume_usd
FROM (SELECT *, sum(if(pause > 1800, 1, 0)) OVER (PARTITION BY taker ORDER BY block_timestamp) AS number FROM pauses)
GROUP BY taker, number
