-- Trading per day and state of its metadata.
-- uses: fills_in_context
SELECT *, fills / sum(fills) OVER (PARTITION BY day) AS fill_share
FROM (
    SELECT block_time::DATE AS day, state, count(*) AS fills, count(DISTINCT token_id) AS tokens,
           sum(usd)::DOUBLE / 1e6 AS volume_usd
    FROM fills_in_context
    GROUP BY ALL
)
