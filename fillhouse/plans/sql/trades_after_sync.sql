-- The trades of the store after listing, indexing and backfill.
-- uses: fills_after_indexing, markets_after_listing, tokens_after_listing, lookup_tokens
WITH wanted AS (
    SELECT DISTINCT response_id, position
    FROM lookup_tokens SEMI JOIN fills_after_indexing USING (token_id)
    ANTI JOIN tokens_after_listing USING (token_id)
),
final_markets AS (
    FROM (FROM markets_after_listing UNION ALL BY NAME FROM lookup_markets NATURAL JOIN wanted)
    QUALIFY row_number() OVER (PARTITION BY condition_id ORDER BY response_id DESC NULLS LAST, position DESC) = 1
),
final_tokens AS (
    FROM (FROM tokens_after_listing UNION ALL BY NAME FROM lookup_tokens NATURAL JOIN wanted)
    QUALIFY row_number() OVER (
        PARTITION BY token_id ORDER BY response_id DESC NULLS LAST, position DESC, outcome_index DESC
    ) = 1
),
final_fills AS (
    SELECT *, [maker_amount_filled, taker_amount_filled][maker_side + 1]::DOUBLE AS usd,
           [taker_amount_filled, maker_amount_filled][maker_side + 1]::DOUBLE AS size
    FROM fills_after_indexing
)
SELECT transaction_hash, log_index, block_number, block_timestamp, epoch_ms(block_timestamp * 1000) AS block_time,
       exchange_name, exchange_version, order_hash, maker, taker, token_id, condition_id, outcome, outcome_index,
       question, market_slug, neg_risk,
       ['BUY', 'SELL'][f.maker_side + 1] AS maker_side, ['SELL', 'BUY'][f.maker_side + 1] AS taker_side,
       size / 1e6 AS shares, usd / 1e6 AS usd_size, usd / nullif(size, 0) AS price,
       f.fee::DOUBLE / 1e6 AS fee, condition_id IS NULL AS unmatched_market
FROM final_fills f LEFT JOIN final_tokens USING (token_id) LEFT JOIN final_markets USING (condition_id)
