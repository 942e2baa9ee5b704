-- What each mode's next run inserts: per key that is not stored, its first valid delivery in range.
-- uses: pending_logs, decoded_logs
SELECT mode, d.* EXCLUDE (arrival_seq)
FROM decoded_logs d
JOIN (SELECT DISTINCT mode, arrival_seq FROM pending_logs) USING (arrival_seq)
ANTI JOIN order_fills USING (transaction_hash, log_index)
QUALIFY row_number() OVER (PARTITION BY mode, d.transaction_hash, d.log_index ORDER BY d.arrival_seq) = 1
