-- Statistics of a store built from the feeds alone in mode all.
-- uses: decoded_logs, matching_logs, listing_tokens, lookup_tokens
WITH bounds AS (
    SELECT (SELECT min(block_number) FROM matching_logs WHERE mode = 'all') AS start_block,
           (SELECT max(block_number) - 64 FROM raw_blocks) AS target_block
),
fills AS (
    SELECT * FROM decoded_logs
    WHERE exchange IN (SELECT address FROM exchange_contracts) AND block_number < (SELECT target_block FROM bounds)
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY arrival_seq) = 1
),
wanted AS (
    SELECT DISTINCT response_id, position
    FROM lookup_tokens SEMI JOIN fills USING (token_id) ANTI JOIN listing_tokens USING (token_id)
),
market_ids AS (
    SELECT condition_id FROM listing_markets UNION SELECT condition_id FROM lookup_markets NATURAL JOIN wanted
),
token_ids AS (SELECT token_id FROM listing_tokens UNION SELECT token_id FROM lookup_tokens NATURAL JOIN wanted)
SELECT (SELECT count(*) FROM market_ids) AS markets, (SELECT count(*) FROM token_ids) AS tokens, count(*) AS fills,
       count(*) FILTER (token_id NOT IN (FROM token_ids)) AS unmatched_fills,
       min(block_number) AS first_block, max(block_number) AS last_block,
       epoch_ms(min(block_timestamp) * 1000) AS first_time, epoch_ms(max(block_timestamp) * 1000) AS last_time,
       ARRAY(
           SELECT format('order_filled:all: block {}, {} rows', target_block, (SELECT count(*) FROM fills))
           FROM bounds WHERE target_block > start_block
       ) AS checkpoints
FROM fills
