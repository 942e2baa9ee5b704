-- Each fill beside its token's average price of the past 24 hours.
-- uses: price_ticks
SELECT transaction_hash, log_index, token_id, price, count(*) OVER past_day AS window_fills,
       (sum(usd) OVER past_day)::DOUBLE / (sum(size) OVER past_day)::DOUBLE AS vwap_24h
FROM price_ticks
WINDOW past_day AS (PARTITION BY token_id ORDER BY block_timestamp RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
