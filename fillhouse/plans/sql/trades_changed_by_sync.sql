-- The trades that a sync adds or alters.
-- uses: trades_after_sync, trades
SELECT c.*, if(t.maker IS NULL, 'inserted', 'updated') AS change
FROM (FROM trades_after_sync EXCEPT FROM trades) c LEFT JOIN trades t USING (transaction_hash, log_index)
