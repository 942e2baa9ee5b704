-- Every fill with its dollars and shares in base units, its price, its two parties and its place on the chain.
SELECT *, if(maker_side = 0, maker_amount_filled, taker_amount_filled) AS usd,
       if(maker_side = 0, taker_amount_filled, maker_amount_filled) AS size,
       usd::DOUBLE / nullif(size, 0)::DOUBLE AS price,
       if(maker_side = 0, maker, taker) AS buyer, if(maker_side = 0, taker, maker) AS seller,
       epoch_ms(block_timestamp * 1000) AS block_time,
       row_number() OVER (ORDER BY block_number, log_index, transaction_hash) AS place
FROM order_fills
