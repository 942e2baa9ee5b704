-- Per key that is not stored, the first valid delivery from a listed contract.
-- uses: decoded_logs
SELECT * EXCLUDE (arrival_seq)
FROM decoded_logs ANTI JOIN order_fills USING (transaction_hash, log_index)
WHERE exchange IN (SELECT address FROM exchange_contracts)
QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY arrival_seq) = 1
