-- Per token its last mention in a valid listing entry, else its stored row.
-- uses: listing_tokens
SELECT * EXCLUDE (updated_at, page_id, position)
FROM (SELECT * FROM tokens UNION ALL BY NAME SELECT * FROM listing_tokens)
QUALIFY row_number() OVER (
    PARTITION BY token_id ORDER BY page_id DESC NULLS LAST, position DESC, outcome_index DESC
) = 1
