-- All fills of each resting order.
-- uses: fill_terms
SELECT order_hash, arg_min(f.maker, place) AS maker, arg_min(f.token_id, place) AS token_id,
       if(arg_min(f.maker_side, place) = 0, 'BUY', 'SELL') AS maker_side, count(*) AS fills,
       count(DISTINCT taker) AS takers, sum(size)::DOUBLE / 1e6 AS shares, sum(usd)::DOUBLE / 1e6 AS volume_usd,
       sum(usd)::DOUBLE / nullif(sum(size), 0)::DOUBLE AS average_price,
       max(block_timestamp) - min(block_timestamp) AS duration_seconds
FROM fill_terms f
GROUP BY order_hash
