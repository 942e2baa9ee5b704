-- The fills without a time, with that of their block if a header gives one.
-- uses: block_times
SELECT transaction_hash, log_index, block_number, b.block_timestamp, b.block_timestamp IS NOT NULL AS repaired
FROM order_fills f LEFT JOIN block_times b USING (block_number)
WHERE f.block_timestamp IS NULL
