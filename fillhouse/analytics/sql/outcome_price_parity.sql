-- The latest prices of a market's outcomes at the end of each of its trading hours.
-- uses: price_ticks
WITH hours AS (
    SELECT DISTINCT condition_id, time_bucket(INTERVAL 1 HOUR, block_time) AS bucket,
           epoch(bucket)::BIGINT + 3600 AS hour_end
    FROM price_ticks JOIN tokens USING (token_id)
),
closes AS (SELECT token_id, block_timestamp, arg_max(price, tick) AS price FROM price_ticks GROUP BY ALL)
SELECT condition_id, bucket, count(*) AS outcomes, sum(c.price) AS price_sum,
       hour_end - min(c.block_timestamp) AS stalest_seconds
FROM hours JOIN tokens t USING (condition_id)
ASOF LEFT JOIN closes c ON c.token_id = t.token_id AND c.block_timestamp < hour_end
GROUP BY condition_id, bucket, hour_end
HAVING count(*) >= 2 AND count(c.price) = count(*)
