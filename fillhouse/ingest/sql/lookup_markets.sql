-- The look-up answers' valid entries.
-- uses: market_entries
SELECT body_id AS response_id, * EXCLUDE (body_id, reason)
FROM market_entries
WHERE source = 'gamma' AND reason IS NULL
