-- Late, repeated and withdrawn logs per day of delivery.
WITH deliveries AS (
    SELECT received_at, removed,
           max(block_number) OVER (ORDER BY arrival_seq) - block_number AS lag,
           row_number() OVER (
               PARTITION BY log_index, regexp_replace(lower(transaction_hash), '^0x', '') ORDER BY arrival_seq
           ) AS delivery
    FROM (SELECT DISTINCT * FROM raw_logs)
)
SELECT received_at::DATE AS day, count(*) AS logs,
       count(*) FILTER (lag > 0) AS late, count(*) FILTER (lag > 64) AS beyond_buffer,
       count(*) FILTER (delivery > 1) AS redelivered, count(*) FILTER (removed) AS removals,
       max(lag) AS max_lag
FROM deliveries
GROUP BY ALL
