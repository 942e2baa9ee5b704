-- Fills and checkpoint after a run over half the range, a stopped run, and two full runs.
-- uses: pending_logs
WITH runs AS (
    SELECT run, start_block,
           if(run <= 2, start_block + (target_block - start_block) // 2, target_block) AS reached
    FROM index_plan, unnest([1, 2, 3, 4]) numbers(run)
    WHERE mode = 'v2'
),
inserts AS (
    SELECT *, (
        SELECT count(DISTINCT (fill_hash, l.log_index))
        FROM pending_logs l ANTI JOIN order_fills f ON f.transaction_hash = l.fill_hash AND f.log_index = l.log_index
        WHERE mode = 'v2' AND reason IS NULL AND l.block_number < reached
    ) AS inserted
    FROM runs
)
SELECT run, (SELECT count(*) FROM order_fills) + inserted AS fills,
       if(reached > start_block, reached, c.last_block) AS last_block,
       if(reached > start_block, coalesce(c.rows_seen, 0) + inserted, c.rows_seen) AS rows_seen
FROM inserts LEFT JOIN checkpoints c ON c.stream = 'order_filled:v2'
