-- The trades of the busiest token.
-- uses: trades, busiest_token
SELECT * FROM trades SEMI JOIN busiest_token USING (token_id)
