-- Every fill with its terms, its token and its market, and which of the two it has.
-- uses: fill_terms
SELECT f.*, t.condition_id, t.outcome, t.outcome_index, m.question, m.market_slug, m.neg_risk, m.tags,
       CASE WHEN t.condition_id IS NULL THEN 'no_token' WHEN m.source IS NULL THEN 'no_market' ELSE 'matched' END
           AS state
FROM fill_terms f LEFT JOIN tokens t USING (token_id) LEFT JOIN markets m USING (condition_id)
