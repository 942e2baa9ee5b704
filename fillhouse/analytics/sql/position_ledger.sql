-- Signed lines with running balances per address and token.
-- uses: fill_legs
SELECT transaction_hash, log_index, role, address, token_id,
       (sign * size)::DOUBLE / 1e6 AS signed_shares, (-sign * usd)::DOUBLE / 1e6 AS signed_usd,
       (sum(sign * size) OVER so_far)::DOUBLE / 1e6 AS balance_shares,
       (sum(-sign * usd) OVER so_far)::DOUBLE / 1e6 AS balance_usd
FROM fill_legs
WINDOW so_far AS (PARTITION BY address, token_id ORDER BY place, role)
