-- Per market its last valid listing entry, else its stored row.
-- uses: listing_markets
SELECT * EXCLUDE (updated_at, page_id, position)
FROM (SELECT * FROM markets UNION ALL BY NAME SELECT * FROM listing_markets)
QUALIFY row_number() OVER (PARTITION BY condition_id ORDER BY page_id DESC NULLS LAST, position DESC) = 1
