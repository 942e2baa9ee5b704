-- Token ids that the listing leaves unmatched, and how many of them a valid look-up entry names.
-- uses: tokens_after_listing, lookup_tokens
SELECT count(*) AS requested, count(*) FILTER (named) AS resolved, count(*) FILTER (NOT named) AS still_missing
FROM (
    SELECT DISTINCT token_id, token_id IN (SELECT token_id FROM lookup_tokens) AS named
    FROM order_fills ANTI JOIN tokens_after_listing USING (token_id)
)
