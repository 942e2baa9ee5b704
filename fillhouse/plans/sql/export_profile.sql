-- Rows, columns and null cells of the four exported datasets.
-- uses: trades
SELECT dataset, row_count, len(filled)::INTEGER AS column_count,
       (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM (
    SELECT 'markets' AS dataset, row_count, [*COLUMNS(* EXCLUDE (row_count))] AS filled
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM markets)
    UNION ALL
    SELECT 'tokens', row_count, [*COLUMNS(* EXCLUDE (row_count))]
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM tokens)
    UNION ALL
    SELECT 'order_fills', row_count, [*COLUMNS(* EXCLUDE (row_count))]
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM order_fills)
    UNION ALL
    SELECT 'trades', row_count, [*COLUMNS(* EXCLUDE (row_count))]
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM trades)
)
