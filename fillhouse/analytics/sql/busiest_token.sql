-- The token with the most fills.
SELECT token_id FROM order_fills GROUP BY token_id ORDER BY count(*) DESC, token_id LIMIT 1
