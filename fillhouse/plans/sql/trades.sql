-- Every fill with its market context, both sides, size and price.
-- uses: fills_in_context
SELECT transaction_hash, log_index, block_number, block_timestamp, block_time, exchange_name, exchange_version,
       order_hash, maker, taker, token_id, condition_id, outcome, outcome_index, question, market_slug, neg_risk,
       ['BUY', 'SELL'][f.maker_side + 1] AS maker_side, ['SELL', 'BUY'][f.maker_side + 1] AS taker_side,
       size::DOUBLE / 1e6 AS shares, usd::DOUBLE / 1e6 AS usd_size, price,
       f.fee::DOUBLE / 1e6 AS fee, state = 'no_token' AS unmatched_market
FROM fills_in_context f
