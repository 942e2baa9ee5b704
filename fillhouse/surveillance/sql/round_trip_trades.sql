-- Each fill with the earliest later fill that returns its lot within an hour.
-- uses: price_ticks
SELECT f.transaction_hash, f.log_index, f.token_id, f.seller, f.buyer, f.size::DOUBLE / 1e6 AS shares,
       r.transaction_hash AS return_hash, r.log_index AS return_log_index,
       r.block_timestamp - f.block_timestamp AS seconds
FROM price_ticks f
JOIN price_ticks r ON r.token_id = f.token_id AND r.size = f.size AND r.buyer = f.seller AND r.seller = f.buyer
WHERE f.maker <> f.taker AND r.tick > f.tick AND r.block_timestamp - f.block_timestamp <= 3600
QUALIFY r.tick = min(r.tick) OVER (PARTITION BY f.tick)
