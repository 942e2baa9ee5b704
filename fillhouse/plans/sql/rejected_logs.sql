-- The logs that cannot become fills.
-- uses: screened_logs
SELECT arrival_seq, block_number, transaction_hash, log_index, reason FROM screened_logs WHERE reason IS NOT NULL
