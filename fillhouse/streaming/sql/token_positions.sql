-- Net shares and dollars per address and token.
-- uses: fill_legs
SELECT address, token_id, count(*) AS legs, sum(sign * size)::DOUBLE / 1e6 AS net_shares,
       sum(-sign * usd)::DOUBLE / 1e6 AS net_usd, max(block_number) AS last_block
FROM fill_legs
GROUP BY ALL
