-- The meanings of each token id that has more than one in the store and the feeds.
-- uses: listing_tokens, lookup_tokens
SELECT token_id, condition_id, outcome, outcome_index, count(updated_at) > 0 AS stored,
       count(page_id) AS listing_mentions, count(response_id) AS lookup_mentions
FROM (FROM tokens UNION ALL BY NAME FROM listing_tokens UNION ALL BY NAME FROM lookup_tokens)
GROUP BY token_id, condition_id, outcome, outcome_index
QUALIFY count(*) OVER (PARTITION BY token_id) > 1
