-- The backfilled markets with stored values in place of nulls, and with their stored tags.
-- uses: markets_after_backfill
SELECT condition_id,
       arg_min(COLUMNS(* EXCLUDE (condition_id, tags, source, updated_at, is_stored)), is_stored::INTEGER),
       arg_max(tags, is_stored::INTEGER) AS tags,
       arg_min(source, is_stored::INTEGER) AS source
FROM (
    SELECT *, false AS is_stored FROM markets_after_backfill
    UNION ALL BY NAME
    SELECT *, true AS is_stored FROM markets
)
GROUP BY condition_id
