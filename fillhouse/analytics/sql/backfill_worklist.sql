-- Unmatched token ids in batches of twenty.
SELECT token_id, number // 20 AS batch_no, (number % 20)::INTEGER AS slot
FROM (
    SELECT token_id, row_number() OVER (ORDER BY token_id) - 1 AS number
    FROM (SELECT token_id FROM order_fills EXCEPT SELECT token_id FROM tokens)
)
