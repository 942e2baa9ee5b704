-- The valid look-up entries that name a traded token which the store lacks.
-- uses: lookup_tokens
SELECT DISTINCT response_id, position
FROM lookup_tokens SEMI JOIN order_fills USING (token_id) ANTI JOIN tokens USING (token_id)
