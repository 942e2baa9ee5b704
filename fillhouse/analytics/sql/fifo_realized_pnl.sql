-- Purchases and sales as stretches of numbered shares, matched where the stretches overlap.
-- uses: fill_legs
WITH lots AS (
    SELECT address, token_id, sign, price, size,
           sum(size) OVER (PARTITION BY address, token_id, sign ORDER BY place) AS upto,
           sum(sign * size) OVER (PARTITION BY address, token_id) AS net
    FROM fill_legs
    WHERE size > 0 AND maker <> taker
),
matches AS (
    SELECT address, token_id, b.net, b.price AS paid, s.price AS got,
           least(b.upto, s.upto) - greatest(b.upto - b.size, s.upto - s.size) AS matched
    FROM lots b JOIN lots s USING (address, token_id)
    WHERE b.sign = 1 AND s.sign = -1 AND matched > 0
)
SELECT address, token_id, sum(matched)::DOUBLE / 1e6 AS matched_shares,
       sum(matched::DOUBLE * paid) / 1e6 AS cost_usd, sum(matched::DOUBLE * got) / 1e6 AS proceeds_usd,
       net::DOUBLE / 1e6 AS open_shares, proceeds_usd - cost_usd AS realized_usd
FROM matches
GROUP BY address, token_id, net
