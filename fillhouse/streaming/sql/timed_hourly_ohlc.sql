-- Hourly candles of the fills that have a time.
-- uses: hourly_ohlc
SELECT * FROM hourly_ohlc WHERE bucket IS NOT NULL
