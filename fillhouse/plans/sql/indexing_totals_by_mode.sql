-- Totals of running modes v1, v2 and all in turn. A key is inserted by the first run that decodes it.
-- uses: pending_logs
WITH inserters AS (
    SELECT arg_min(mode, list_position(['v1', 'v2', 'all'], mode)) AS mode
    FROM pending_logs l ANTI JOIN order_fills f ON f.transaction_hash = l.fill_hash AND f.log_index = l.log_index
    WHERE reason IS NULL AND mode <> 'both'
    GROUP BY fill_hash, l.log_index
),
totals AS (
    SELECT 'order_filled:' || mode AS stream, up_to_date, target_block,
           (SELECT count(*) FROM pending_logs l WHERE l.mode = p.mode AND reason IS NULL) AS decoded,
           (SELECT count(reason) FROM pending_logs l WHERE l.mode = p.mode) AS skipped,
           (SELECT count(*) FROM inserters i WHERE i.mode = p.mode) AS inserted
    FROM index_plan p
    WHERE mode <> 'both'
)
SELECT stream, decoded, skipped, inserted,
       if(up_to_date, c.last_block, target_block) AS last_block,
       if(up_to_date, c.rows_seen, coalesce(c.rows_seen, 0) + inserted) AS rows_seen
FROM totals LEFT JOIN checkpoints c USING (stream)
