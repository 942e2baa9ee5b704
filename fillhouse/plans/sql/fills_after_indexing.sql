-- The stored fills after a run in mode v2.
-- uses: pending_fills
SELECT * FROM order_fills UNION ALL BY NAME SELECT * EXCLUDE (mode) FROM pending_fills WHERE mode = 'v2'
