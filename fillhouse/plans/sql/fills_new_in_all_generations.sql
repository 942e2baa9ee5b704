-- What a run in mode all inserts.
-- uses: pending_fills
SELECT * EXCLUDE (mode) FROM pending_fills WHERE mode = 'all'
