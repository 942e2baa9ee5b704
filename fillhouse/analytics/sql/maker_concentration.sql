-- Makers' shares of each market's dollars.
-- uses: fills_in_context
WITH makers AS (
    SELECT condition_id, maker, sum(usd) AS made, sum(sum(usd)) OVER (PARTITION BY condition_id) AS total
    FROM fills_in_context
    WHERE state <> 'no_token'
    GROUP BY condition_id, maker
)
SELECT condition_id, total::DOUBLE / 1e6 AS volume_usd, count(*) AS makers,
       first(maker ORDER BY made DESC, maker) AS top_maker, max(made::DOUBLE / total::DOUBLE) AS top_share,
       sum((made::DOUBLE / total::DOUBLE) ** 2) AS hhi
FROM makers
WHERE total > 0
GROUP BY condition_id, total
