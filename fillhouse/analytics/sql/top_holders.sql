-- The ten largest long positions per token.
-- uses: fill_legs
SELECT token_id, (row_number() OVER (PARTITION BY token_id ORDER BY net DESC, address))::INTEGER AS rank, address,
       net::DOUBLE / 1e6 AS net_shares, net::DOUBLE / (sum(net) OVER (PARTITION BY token_id))::DOUBLE AS holding_share
FROM (SELECT token_id, address, sum(sign * size) AS net FROM fill_legs GROUP BY ALL HAVING net > 0)
QUALIFY rank <= 10
