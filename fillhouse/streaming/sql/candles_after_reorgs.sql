-- Hourly candles of the fills that stand after the last change of each.
-- uses: fills_after_reorgs
WITH order_fills AS (FROM fills_after_reorgs) FROM ({{timed_hourly_ohlc}})
