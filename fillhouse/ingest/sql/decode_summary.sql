-- Logs per contract and outcome of screening.
-- uses: screened_logs
SELECT exchange_name, coalesce(reason, 'decoded') AS status, count(*) AS logs,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM screened_logs
GROUP BY ALL
