-- What each of six stretches of a run in mode v2 reads and commits; a second run takes over at the third.
-- uses: pending_logs
WITH stretches AS (
    SELECT (target_block - start_block + 5) // 6 AS length,
           unnest(range(start_block, target_block, greatest(length, 1))) AS from_block, target_block
    FROM index_plan WHERE mode = 'v2'
),
logs AS (FROM pending_logs WHERE mode = 'v2'),
new_keys AS (
    SELECT min(l.block_number) AS block_number
    FROM logs l ANTI JOIN order_fills f ON f.transaction_hash = l.fill_hash AND f.log_index = l.log_index
    WHERE reason IS NULL
    GROUP BY fill_hash, l.log_index
)
SELECT (row_number() OVER (ORDER BY from_block))::INTEGER AS stretch, if(stretch < 3, 1, 2) AS run, from_block,
       decoded, skipped, inserted, (SELECT count(*) FROM order_fills) + so_far AS fills, last_block,
       coalesce((SELECT rows_seen FROM checkpoints WHERE stream = 'order_filled:v2'), 0) + so_far AS rows_seen
FROM (SELECT from_block, least(from_block + length, target_block) AS last_block FROM stretches),
LATERAL (
    SELECT count(*) - count(reason) AS decoded, count(reason) AS skipped
    FROM logs WHERE block_number >= from_block AND block_number < last_block
),
LATERAL (
    SELECT count(*) FILTER (block_number >= from_block) AS inserted, count(*) AS so_far
    FROM new_keys WHERE block_number < last_block
)
