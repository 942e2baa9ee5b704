-- Active addresses by first week and weeks since.
-- uses: fill_legs
WITH activity AS (
    SELECT address, date_trunc('week', block_time)::DATE AS week FROM fill_legs WHERE block_timestamp IS NOT NULL
),
cohorts AS (
    SELECT address, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM activity
    GROUP BY address
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(DISTINCT address) AS active_traders,
       cohort_size, active_traders / cohort_size AS retention
FROM activity JOIN cohorts USING (address)
GROUP BY cohort_week, week, cohort_size
