-- Each block as a batch that its first malformed log fails.
-- uses: screened_logs
SELECT block_number, count(*) AS logs, count(*) FILTER (s.reason <> 'removed') = 0 AS passed,
       if(passed, count(*) FILTER (removed IS NOT TRUE), 0) AS fills,
       min(arrival_seq) FILTER (s.reason <> 'removed') AS failed_seq,
       arg_min(s.reason, arrival_seq) FILTER (s.reason <> 'removed') AS reason
FROM screened_logs s
GROUP BY block_number
