-- The stored fills after the last change of each key has been applied.
-- uses: decoded_logs
WITH deciding AS (
    SELECT fill_hash AS transaction_hash, log_index, max(arrival_seq) AS arrival_seq
    FROM screened_logs
    WHERE contract_version IS NOT NULL AND (removed OR reason IS NULL)
    GROUP BY ALL
)
SELECT * FROM order_fills ANTI JOIN deciding USING (transaction_hash, log_index)
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (arrival_seq) FROM decoded_logs SEMI JOIN deciding USING (arrival_seq)
