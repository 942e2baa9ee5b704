-- Per token its last mention in a wanted look-up entry, else its stored row.
-- uses: wanted_lookups
SELECT * EXCLUDE (updated_at, response_id, position)
FROM (SELECT * FROM tokens UNION ALL BY NAME SELECT * FROM lookup_tokens NATURAL JOIN wanted_lookups)
QUALIFY row_number() OVER (
    PARTITION BY token_id ORDER BY response_id DESC NULLS LAST, position DESC, outcome_index DESC
) = 1
