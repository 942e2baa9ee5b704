-- Per market its last wanted look-up entry, else its stored row.
-- uses: wanted_lookups
SELECT * EXCLUDE (updated_at, response_id, position)
FROM (SELECT * FROM markets UNION ALL BY NAME SELECT * FROM lookup_markets NATURAL JOIN wanted_lookups)
QUALIFY row_number() OVER (PARTITION BY condition_id ORDER BY response_id DESC NULLS LAST, position DESC) = 1
