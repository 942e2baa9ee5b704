-- Trading per exchange contract and generation.
-- uses: fill_terms
SELECT exchange_name, exchange_version, count(*) AS fills, sum(usd)::DOUBLE / 1e6 AS volume_usd,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM fill_terms
GROUP BY ALL
