-- Each fill's last removal notice, its last valid delivery after that, and its stored block.
-- uses: screened_logs
WITH latest AS (
    SELECT fill_hash AS transaction_hash, log_index, reason, arrival_seq, block_number
    FROM screened_logs
    WHERE contract_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fill_hash, log_index, reason ORDER BY arrival_seq DESC) = 1
)
SELECT transaction_hash, log_index, r.block_number AS withdrawn_block,
       if(v.arrival_seq > r.arrival_seq, v.block_number, NULL) AS restored_block, f.block_number AS stored_block,
       stored_block IS NOT NULL AND (restored_block IS NULL OR restored_block <> stored_block) AS stale
FROM (FROM latest WHERE reason = 'removed') r
LEFT JOIN (FROM latest WHERE reason IS NULL) v USING (transaction_hash, log_index)
LEFT JOIN order_fills f USING (transaction_hash, log_index)
