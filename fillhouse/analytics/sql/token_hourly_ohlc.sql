-- Hourly candles of the busiest token.
-- uses: hourly_ohlc, busiest_token
SELECT * EXCLUDE (token_id) FROM hourly_ohlc SEMI JOIN busiest_token USING (token_id)
