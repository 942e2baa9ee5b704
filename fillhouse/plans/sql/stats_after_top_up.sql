-- Statistics of the store after indexing in mode v2 and a backfill, without the listing.
-- uses: fills_after_indexing, lookup_tokens
WITH wanted AS (
    SELECT DISTINCT response_id, position
    FROM lookup_tokens SEMI JOIN fills_after_indexing USING (token_id) ANTI JOIN tokens USING (token_id)
),
market_ids AS (SELECT condition_id FROM markets UNION SELECT condition_id FROM lookup_markets NATURAL JOIN wanted),
token_ids AS (SELECT token_id FROM tokens UNION SELECT token_id FROM lookup_tokens NATURAL JOIN wanted),
moves AS (
    SELECT stream, last_block, rows_seen FROM checkpoints
    UNION ALL
    SELECT 'order_filled:v2', target_block, (SELECT count(*) FROM pending_fills WHERE mode = 'v2')
    FROM index_plan WHERE mode = 'v2' AND NOT up_to_date
)
SELECT (SELECT count(*) FROM market_ids) AS markets, (SELECT count(*) FROM token_ids) AS tokens, count(*) AS fills,
       count(*) FILTER (token_id NOT IN (FROM token_ids)) AS unmatched_fills,
       min(block_number) AS first_block, max(block_number) AS last_block,
       epoch_ms(min(block_timestamp) * 1000) AS first_time, epoch_ms(max(block_timestamp) * 1000) AS last_time,
       ARRAY(
           SELECT format('{}: block {}, {} rows', stream, max(m.last_block), sum(rows_seen)::BIGINT)
           FROM moves m GROUP BY stream ORDER BY stream
       ) AS checkpoints
FROM fills_after_indexing
