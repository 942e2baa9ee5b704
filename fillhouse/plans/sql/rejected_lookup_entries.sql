-- The look-up answers' invalid entries.
-- uses: market_entries
SELECT body_id AS response_id, position, condition_id, reason
FROM market_entries
WHERE source = 'gamma' AND reason IS NOT NULL
