-- The listing's invalid entries.
-- uses: listing_entries
SELECT page_id, position, condition_id, reason FROM listing_entries WHERE reason IS NOT NULL
