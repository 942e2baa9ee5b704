-- All pairs of markets with ten or more traders and a Jaccard similarity of 0.3 or more.
-- uses: fill_legs
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY condition_id) AS traders
    FROM (SELECT DISTINCT condition_id, address FROM fill_legs WHERE state <> 'no_token')
    QUALIFY traders >= 10
)
SELECT a.condition_id AS condition_a, b.condition_id AS condition_b, count(*) AS shared_traders,
       count(*) / (a.traders + b.traders - count(*)) AS jaccard
FROM members a JOIN members b ON a.address = b.address AND a.condition_id < b.condition_id
GROUP BY a.condition_id, b.condition_id, a.traders, b.traders
HAVING 10 * count(*) >= 3 * (a.traders + b.traders - count(*))
