-- Takers whose fills follow another's within a minute in three or more tokens.
SELECT l.taker AS leader, f.taker AS follower, count(DISTINCT token_id) AS tokens,
       count(DISTINCT (f.transaction_hash, f.log_index)) AS following_fills
FROM order_fills l JOIN order_fills f USING (token_id, maker_side)
WHERE l.taker <> f.taker AND f.block_timestamp - l.block_timestamp BETWEEN 1 AND 60
GROUP BY ALL
HAVING count(DISTINCT token_id) >= 3
