-- The trades whose token is known.
-- uses: trades
SELECT * FROM trades WHERE NOT unmatched_market
