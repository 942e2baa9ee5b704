-- The trades that the feed's removals and redeliveries add, alter or delete.
-- uses: fills_after_reorgs, trades
WITH corrected AS (WITH order_fills AS (FROM fills_after_reorgs) FROM ({{trades}}))
SELECT c.*, if(t.maker IS NULL, 'inserted', 'updated') AS change
FROM (FROM corrected EXCEPT FROM trades) c LEFT JOIN trades t USING (transaction_hash, log_index)
UNION ALL
SELECT *, 'deleted' FROM trades ANTI JOIN corrected USING (transaction_hash, log_index)
