-- Cash and marked positions per address.
-- uses: fill_legs, token_payouts
WITH positions AS (
    SELECT address, token_id, sum(sign * size) AS net, sum(-sign * usd) AS cash FROM fill_legs GROUP BY ALL
),
last_prices AS (SELECT token_id, arg_max(price, place) AS price FROM fill_terms WHERE size > 0 GROUP BY ALL)
SELECT address, sum(cash)::DOUBLE / 1e6 AS net_usd,
       sum(greatest(net, 0)::DOUBLE / 1e6 * coalesce(payout, price, 0)) AS long_value,
       sum(greatest(-net, 0)::DOUBLE / 1e6 * coalesce(payout, price, 0)) AS short_value,
       net_usd + long_value - short_value AS pnl_usd
FROM positions LEFT JOIN token_payouts USING (token_id) LEFT JOIN last_prices USING (token_id)
GROUP BY address
