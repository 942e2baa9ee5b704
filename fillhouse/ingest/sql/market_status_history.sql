-- Runs of equal status among each market's valid listings.
-- uses: listing_markets
WITH compared AS (
    SELECT *, [active, closed, accepting_orders] IS DISTINCT FROM
              lag([active, closed, accepting_orders]) OVER listed AS changed
    FROM listing_markets
    WINDOW listed AS (PARTITION BY condition_id ORDER BY page_id, position)
),
runs AS (
    SELECT condition_id, version::INTEGER AS version, active, closed, accepting_orders,
           count(*) AS observations, first(fetched_at ORDER BY page_id, position) AS valid_from
    FROM (
        SELECT *, sum(changed::INTEGER) OVER (PARTITION BY condition_id ORDER BY page_id, position) AS version
        FROM compared
    ) JOIN clob_pages USING (page_id)
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY condition_id ORDER BY version) AS valid_to FROM runs
