-- Each token's last valid log with shares, by place on the chain.
-- uses: decoded_logs
SELECT token_id, usd / size AS price, size / 1e6 AS shares, block_number, log_index, transaction_hash
FROM (
    SELECT *, if(maker_side = 0, maker_amount_filled, taker_amount_filled)::DOUBLE AS usd,
           if(maker_side = 0, taker_amount_filled, maker_amount_filled)::DOUBLE AS size
    FROM decoded_logs
)
WHERE size > 0 AND exchange IN (SELECT address FROM exchange_contracts)
QUALIFY row_number() OVER (
    PARTITION BY token_id ORDER BY block_number DESC, log_index DESC, transaction_hash DESC, arrival_seq DESC
) = 1
