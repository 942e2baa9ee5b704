-- Every fill once for its buyer and once for its seller.
-- uses: fills_in_context
SELECT *, buyer AS address, if(maker_side = 0, 'maker', 'taker') AS role, 1 AS sign FROM fills_in_context
UNION ALL
SELECT *, seller, if(maker_side = 0, 'taker', 'maker'), -1 FROM fills_in_context
