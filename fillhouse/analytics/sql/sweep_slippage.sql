-- A taker's fills of one token and side within one transaction, if there are several.
-- uses: fill_terms
SELECT transaction_hash, taker, token_id, if(maker_side = 0, 'SELL', 'BUY') AS taker_side, count(*) AS fills,
       count(DISTINCT maker) AS makers, sum(size)::DOUBLE / 1e6 AS shares, arg_min(price, log_index) AS first_price,
       if(maker_side = 0, min(price), max(price)) AS worst_price,
       sum(usd)::DOUBLE / sum(size)::DOUBLE AS average_price
FROM fill_terms
WHERE size > 0
GROUP BY transaction_hash, taker, token_id, maker_side
HAVING count(*) >= 2
