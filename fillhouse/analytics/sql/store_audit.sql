-- Rows checked and rows failing, per check.
-- uses: fills_in_context
WITH of_fills AS (
    SELECT count(*) AS checked,
           count(*) FILTER (block_timestamp IS NULL) AS fill_without_time,
           count(*) FILTER (state = 'no_token') AS fill_without_token,
           count(*) FILTER (state = 'no_market') AS fill_without_market,
           count(*) FILTER (size = 0) AS zero_shares,
           count(*) FILTER (size > 0 AND usd > size) AS price_above_one,
           count(*) FILTER (maker = taker) AS self_trade,
           count(*) FILTER (exchange_name = 'unknown') AS unknown_exchange
    FROM fills_in_context
)
SELECT check_name, checked, violations
FROM (UNPIVOT of_fills ON COLUMNS(* EXCLUDE (checked)) INTO NAME check_name VALUE violations)
UNION ALL
SELECT 'token_without_market', count(*), count(*) FILTER (condition_id NOT IN (SELECT condition_id FROM markets))
FROM tokens
UNION ALL
SELECT 'market_without_token', count(*), count(*) FILTER (condition_id NOT IN (SELECT condition_id FROM tokens))
FROM markets
