-- Blocks with an untimed fill or a matching log, but no readable header.
-- uses: matching_logs, block_times
SELECT block_number, if(block_number IN (SELECT block_number FROM raw_blocks), 'unreadable', 'missing') AS problem,
       count(*) FILTER (is_fill) AS untimed_fills, count(*) FILTER (NOT is_fill) AS logs
FROM (
    SELECT block_number, true AS is_fill FROM order_fills WHERE block_timestamp IS NULL
    UNION ALL
    SELECT block_number, false FROM matching_logs WHERE mode = 'all'
) ANTI JOIN block_times USING (block_number)
GROUP BY block_number
