-- The greatest readable time of each block.
SELECT block_number, max(try_cast(b.block_timestamp AS BIGINT)) AS block_timestamp
FROM raw_blocks b
WHERE block_number IS NOT NULL
  AND regexp_full_match(b.block_timestamp, '[0-9]+|0x[0-9a-fA-F]+')
  AND try_cast(b.block_timestamp AS BIGINT) >= 0
GROUP BY block_number
