-- Listing entries with their tags, and with malformed tokens as a further reason to reject them.
-- uses: market_entries, listed_outcomes
SELECT page_id, m.* EXCLUDE (body_id) REPLACE (
    CASE json_type(entry, '$.tags')
        WHEN 'ARRAY' THEN json_extract_string(entry, '$.tags[*]')
        WHEN 'VARCHAR' THEN [tag FOR tag IN [json_extract_string(entry, '$.tags')] IF tag <> '']
        ELSE []
    END AS tags,
    coalesce(m.reason, (
        SELECT max('bad_token') FROM listed_outcomes o
        WHERE o.page_id = e.page_id AND o.position = e.position AND o.malformed
    )) AS reason
)
FROM listing_elements e
JOIN market_entries m ON m.source = 'clob' AND m.body_id = e.page_id AND m.position = e.position
