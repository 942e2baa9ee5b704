-- Keys on which the store and the feed differ, over the blocks that both cover.
-- uses: decoded_logs
WITH stored AS (SELECT * FROM order_fills WHERE block_number >= (SELECT min(block_number) FROM raw_logs)),
feed AS (
    SELECT * FROM decoded_logs
    WHERE exchange IN (SELECT address FROM exchange_contracts)
      AND block_number <= (SELECT max(block_number) FROM order_fills)
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY arrival_seq) = 1
)
SELECT transaction_hash, log_index,
       CASE WHEN s.maker IS NULL THEN 'missing_in_store' WHEN f.maker IS NULL THEN 'missing_in_feed'
            ELSE 'differs' END AS finding,
       s.block_number AS stored_block, f.block_number AS feed_block,
       [name FOR name IN [
           if(s.block_number <> f.block_number, 'block_number', NULL),
           if(s.block_timestamp IS DISTINCT FROM f.block_timestamp, 'block_timestamp', NULL),
           if(s.exchange <> f.exchange, 'exchange', NULL),
           if(s.exchange_name <> f.exchange_name, 'exchange_name', NULL),
           if(s.exchange_version <> f.exchange_version, 'exchange_version', NULL),
           if(s.fee <> f.fee, 'fee', NULL),
           if(s.maker <> f.maker, 'maker', NULL),
           if(s.maker_amount_filled <> f.maker_amount_filled, 'maker_amount_filled', NULL),
           if(s.maker_side <> f.maker_side, 'maker_side', NULL),
           if(s.order_hash <> f.order_hash, 'order_hash', NULL),
           if(s.taker <> f.taker, 'taker', NULL),
           if(s.taker_amount_filled <> f.taker_amount_filled, 'taker_amount_filled', NULL),
           if(s.token_id <> f.token_id, 'token_id', NULL)
       ] IF name IS NOT NULL AND finding = 'differs'] AS differing
FROM stored s FULL JOIN feed f USING (transaction_hash, log_index)
WHERE finding <> 'differs' OR len(differing) > 0
