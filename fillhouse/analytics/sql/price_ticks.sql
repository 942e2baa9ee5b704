-- The fills that have both a time and a price, numbered in order of time.
-- uses: fill_terms
SELECT *, row_number() OVER (ORDER BY block_timestamp, place) AS tick
FROM fill_terms
WHERE size > 0 AND block_timestamp IS NOT NULL
