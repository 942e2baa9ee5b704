-- What the store holds.
-- uses: fills_in_context
SELECT (SELECT count(*) FROM markets) AS markets, (SELECT count(*) FROM tokens) AS tokens,
       count(*) AS fills, count(*) FILTER (state = 'no_token') AS unmatched_fills,
       min(block_number) AS first_block, max(block_number) AS last_block,
       min(block_time) AS first_time, max(block_time) AS last_time,
       ARRAY(
           SELECT format('{}: block {}, {} rows', stream, c.last_block, rows_seen) FROM checkpoints c ORDER BY stream
       ) AS checkpoints
FROM fills_in_context
