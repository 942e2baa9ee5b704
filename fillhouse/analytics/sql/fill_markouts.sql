-- Each fill beside its token's last price five minutes and one hour later.
-- uses: price_ticks
WITH closes AS (SELECT token_id, block_timestamp, arg_max(price, tick) AS price FROM price_ticks GROUP BY ALL)
SELECT transaction_hash, log_index, maker, if(f.maker_side = 0, 'BUY', 'SELL') AS maker_side, f.price,
       soon.price AS price_5m, later.price AS price_1h
FROM price_ticks f
ASOF JOIN closes soon ON soon.token_id = f.token_id AND soon.block_timestamp <= f.block_timestamp + 300
ASOF JOIN closes later ON later.token_id = f.token_id AND later.block_timestamp <= f.block_timestamp + 3600
