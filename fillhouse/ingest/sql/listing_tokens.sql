-- The tokens of the listing's valid entries.
-- uses: listing_markets
SELECT page_id, position, token_id, condition_id, outcome, outcome_index, price, winner
FROM listed_outcomes JOIN listing_markets USING (page_id, position)
