-- The trades of a store without checkpoints after a run in mode v2, and whether each fill was there before.
WITH caught_up AS (
    WITH checkpoints AS (FROM main.checkpoints LIMIT 0) FROM ({{fills_after_indexing}})
),
new_trades AS (WITH order_fills AS (FROM caught_up) FROM ({{trades}}))
SELECT t.*, f.maker IS NOT NULL AS restored
FROM new_trades t LEFT JOIN order_fills f USING (transaction_hash, log_index)
