-- The listing's valid entries.
-- uses: listing_entries
SELECT * EXCLUDE (reason) FROM listing_entries WHERE reason IS NULL
