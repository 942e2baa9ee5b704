-- Winnings on kept shares, weighed by how late, how fresh and how focused they were. End dates name their zone.
-- uses: fill_legs
WITH bets AS (
    SELECT address, block_timestamp AS second, if(sign = 1, usd::DOUBLE, 0) AS spent,
           (sum(if(sign = 1, size, -size)) OVER holding)::DOUBLE
               / (sum(size) FILTER (sign = 1) OVER holding)::DOUBLE AS kept,
           if(sign = 1 AND t.winner AND l.price < 1 AND kept > 0, kept * (size - usd)::DOUBLE / 1e6, NULL) AS gain,
           epoch(try_cast(m.end_date_iso AS TIMESTAMPTZ)) - block_timestamp AS seconds_left,
           (SELECT min(block_timestamp) FROM order_fills) AS history_start
    FROM fill_legs l LEFT JOIN tokens t USING (token_id) LEFT JOIN markets m ON m.condition_id = t.condition_id
    WHERE size > 0 AND maker <> taker AND block_timestamp IS NOT NULL
    WINDOW holding AS (PARTITION BY address, token_id)
)
SELECT address, epoch_ms(min(second) * 1000) AS first_seen, count(*) AS fills, count(gain) AS winning_bets,
       coalesce(sum(gain), 0) AS winnings_usd,
       coalesce(sum(gain * 0.5 ** (abs(seconds_left) / 172800)) / sum(gain), 0) AS lateness,
       (1 - 0.5 ** ((min(second) - min(history_start)) / 604800))
           * coalesce(0.5 ** ((sum(gain * second) / sum(gain) - min(second)) / 604800), 0) AS freshness,
       coalesce(sum(kept * spent) FILTER (gain > 0) / nullif(sum(spent), 0), 0) AS focus,
       winnings_usd / (winnings_usd + 1000)
           * (0.25 + 0.75 * lateness) * (0.25 + 0.75 * freshness) * (0.25 + 0.75 * focus) AS score
FROM bets
GROUP BY address
