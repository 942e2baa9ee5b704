-- A new store's fills after indexing the last three quarters of the logs' blocks.
-- uses: decoded_logs
SELECT * EXCLUDE (arrival_seq)
FROM decoded_logs
WHERE exchange IN (SELECT address FROM exchange_contracts)
  AND block_number >= (SELECT min(block_number) + (max(block_number) - min(block_number)) // 4 FROM raw_logs)
  AND block_number < (SELECT max(block_number) FROM raw_logs)
QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY arrival_seq) = 1
