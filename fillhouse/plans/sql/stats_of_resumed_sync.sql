-- Statistics of a new store in mode all after its first commit of a third of the logs, and after two whole syncs.
-- uses: decoded_logs, matching_logs, listing_tokens, lookup_tokens
WITH bounds AS (
    SELECT (SELECT min(block_number) FROM matching_logs WHERE mode = 'all') AS start_block,
           (SELECT max(block_number) - 64 FROM raw_blocks) AS target_block
),
logs AS (
    SELECT *, count(*) OVER (ORDER BY block_number) AS so_far, (count(*) OVER () + 2) // 3 AS flush_every
    FROM decoded_logs
    WHERE exchange IN (SELECT address FROM exchange_contracts) AND block_number < (SELECT target_block FROM bounds)
),
first_cut AS (SELECT min(block_number) + 1 AS block, min(so_far) AS taken FROM logs WHERE so_far >= flush_every),
second_cut AS (SELECT min(block_number) + 1 AS block FROM logs, first_cut WHERE so_far >= taken + flush_every),
all_fills AS (
    SELECT logs.* FROM logs, first_cut a, second_cut b
    QUALIFY row_number() OVER (
        PARTITION BY transaction_hash, log_index ORDER BY block_number >= a.block, block_number >= b.block, arrival_seq
    ) = 1
),
wanted AS (
    SELECT DISTINCT response_id, position
    FROM lookup_tokens SEMI JOIN all_fills USING (token_id) ANTI JOIN listing_tokens USING (token_id)
),
market_ids AS (
    SELECT condition_id, 1 AS since FROM listing_markets
    UNION SELECT condition_id, 2 FROM lookup_markets NATURAL JOIN wanted
),
token_ids AS (
    SELECT token_id, min(since) AS since
    FROM (
        SELECT token_id, 1 AS since FROM listing_tokens UNION SELECT token_id, 2 FROM lookup_tokens NATURAL JOIN wanted
    )
    GROUP BY token_id
),
runs AS (
    SELECT run, if(target_block > start_block, coalesce(if(run = 1, block, NULL), target_block), NULL) AS reached
    FROM unnest([1, 2, 3]) numbers(run), bounds, first_cut
)
SELECT run, (SELECT count(DISTINCT condition_id) FROM market_ids WHERE since <= run) AS markets,
       (SELECT count(*) FROM token_ids WHERE since <= run) AS tokens, count(log_index) AS fills,
       count(log_index) FILTER ((t.since <= run) IS NOT TRUE) AS unmatched_fills,
       min(block_number) AS first_block, max(block_number) AS last_block,
       epoch_ms(min(block_timestamp) * 1000) AS first_time, epoch_ms(max(block_timestamp) * 1000) AS last_time,
       if(reached IS NULL, [], [format('order_filled:all: block {}, {} rows', reached, count(log_index))])
           AS checkpoints,
       if(run > 1, count(log_index), NULL) AS trades
FROM runs LEFT JOIN all_fills ON block_number < reached LEFT JOIN token_ids t USING (token_id)
GROUP BY run, reached
