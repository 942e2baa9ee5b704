-- Net shares and dollars per address, question and outcome.
-- uses: fill_legs
SELECT address, question, outcome, sum(sign * size)::DOUBLE / 1e6 AS net_shares,
       sum(-sign * usd)::DOUBLE / 1e6 AS net_usd
FROM fill_legs
GROUP BY ALL
