-- Fees by generation, contract and day, with subtotals.
-- uses: fill_terms
SELECT (3 - grouping(exchange_version) - grouping(exchange_name) - grouping(day))::INTEGER AS level,
       exchange_version, exchange_name, day, count(*) AS fills, count(*) FILTER (fee > 0) AS paying_fills,
       coalesce(sum(fee), 0)::DOUBLE / 1e6 AS fee_usd, coalesce(sum(usd), 0)::DOUBLE / 1e6 AS volume_usd,
       sum(fee)::DOUBLE / nullif(sum(usd), 0)::DOUBLE AS fee_rate
FROM (SELECT *, block_time::DATE AS day FROM fill_terms)
GROUP BY ROLLUP (exchange_version, exchange_name, day)
