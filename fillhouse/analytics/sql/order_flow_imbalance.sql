-- Takers' purchases and sales per token and hour.
-- uses: fill_terms
SELECT token_id, bucket, bought::DOUBLE / 1e6 AS buy_usd, sold::DOUBLE / 1e6 AS sell_usd,
       (bought - sold)::DOUBLE / nullif(bought + sold, 0)::DOUBLE AS imbalance,
       (sum(bought - sold) OVER (PARTITION BY token_id ORDER BY bucket))::DOUBLE / 1e6 AS cumulative_net_usd
FROM (
    SELECT token_id, time_bucket(INTERVAL 1 HOUR, block_time) AS bucket,
           coalesce(sum(usd) FILTER (maker_side <> 0), 0) AS bought,
           coalesce(sum(usd) FILTER (maker_side = 0), 0) AS sold
    FROM fill_terms
    WHERE block_timestamp IS NOT NULL
    GROUP BY ALL
)
