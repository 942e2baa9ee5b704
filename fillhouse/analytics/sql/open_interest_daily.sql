-- Long balances per token at the end of each of its trading days.
-- uses: fill_legs
WITH moves AS (
    SELECT token_id, address, block_time::DATE AS day, sum(sign * size) AS moved
    FROM fill_legs
    WHERE block_timestamp IS NOT NULL
    GROUP BY ALL
),
balances AS (
    SELECT d.token_id, d.day, address, sum(moved) AS balance
    FROM (SELECT DISTINCT token_id, day FROM moves) d JOIN moves m ON m.token_id = d.token_id AND m.day <= d.day
    GROUP BY ALL
)
SELECT token_id, day, count(*) FILTER (balance > 0) AS holders, sum(greatest(balance, 0))::DOUBLE / 1e6 AS open_shares
FROM balances
GROUP BY ALL
