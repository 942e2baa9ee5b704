-- Trading per market tag and week.
-- uses: fills_in_context
SELECT tag, date_trunc('week', block_time)::DATE AS week, count(*) AS fills, sum(usd)::DOUBLE / 1e6 AS volume_usd,
       count(DISTINCT taker) AS takers, count(DISTINCT condition_id) AS markets
FROM (SELECT *, unnest(if(list_unique(tags) > 0, list_distinct(tags), [NULL])) AS tag FROM fills_in_context)
WHERE block_timestamp IS NOT NULL
GROUP BY ALL
