-- Where each mode's next run starts and stops.
-- uses: matching_logs
WITH ranges AS (
    SELECT mode,
           (SELECT last_block FROM checkpoints WHERE stream = 'order_filled:' || mode) AS saved,
           (SELECT min(block_number) FROM matching_logs l WHERE l.mode = modes.mode) AS first_log,
           (SELECT max(block_number) FROM raw_blocks) AS head_block
    FROM unnest(['v1', 'v2', 'all', 'both']) modes(mode)
)
SELECT mode, coalesce(saved, first_log) AS start_block,
       CASE WHEN saved IS NOT NULL THEN 'checkpoint' WHEN first_log IS NOT NULL THEN 'first_log' ELSE 'none' END
           AS start_source,
       head_block, head_block - 64 AS target_block,
       (
           SELECT count(*) FROM matching_logs l
           WHERE l.mode = r.mode AND block_number >= coalesce(saved, first_log) AND block_number < head_block - 64
       ) AS pending_logs,
       (target_block > start_block) IS NOT TRUE AS up_to_date
FROM ranges r
