-- The totals of a listing sync.
-- uses: markets_after_listing, tokens_after_listing
SELECT (SELECT count(DISTINCT page_id) FROM listing_elements) AS pages,
       (SELECT count(*) FROM listing_markets) AS markets,
       (SELECT count(*) FROM listing_tokens) AS tokens,
       (SELECT count(reason) FROM listing_entries) AS invalid,
       (SELECT count(*) FROM markets_after_listing) - (SELECT count(*) FROM markets) AS new_markets,
       (SELECT count(*) FROM tokens_after_listing) - (SELECT count(*) FROM tokens) AS new_tokens
