-- Fields and JSON types of the listing's entries. Of a repeated name the last counts.
-- uses: listing_elements
WITH members AS (
    SELECT e.fetched_at, m.key AS field, m.type
    FROM (SELECT * FROM listing_elements WHERE json_type(entry) = 'OBJECT') e, json_each(e.entry) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY e.page_id, e.position, m.key)
)
SELECT field,
       CASE type WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'text'
                 WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS entries, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members
GROUP BY ALL
