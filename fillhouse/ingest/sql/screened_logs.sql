-- Every log with its layout, its contract, its first five words and the reason to reject it, if any.
WITH labelled AS (
    SELECT l.*,
           '0x' || regexp_replace(lower(l.transaction_hash), '^0x', '') AS fill_hash,
           regexp_replace(lower(coalesce(l.data, '')), '^0x', '') AS digits,
           [substr(digits, 64 * i + 1, 64) FOR i IN range(5)] AS words,
           e.exchange_version,
           c.exchange_version AS contract_version,
           coalesce(c.exchange_name, 'unknown') AS exchange_name
    FROM raw_logs l
    LEFT JOIN event_layouts e ON e.topic0 = '0x' || regexp_replace(lower(l.topic0), '^0x', '')
    LEFT JOIN exchange_contracts c ON c.address = lower(l.address)
)
SELECT *, CASE
    WHEN removed THEN 'removed'
    WHEN len([t FOR t IN [topic0, topic1, topic2, topic3] IF t <> '']) < 4 THEN 'too_few_topics'
    WHEN exchange_version IS NULL THEN 'unknown_topic'
    WHEN length(digits) // 64 < if(exchange_version = 'v2', 7, 5) THEN 'short_data'
    WHEN regexp_matches(left(digits, 320), '[^0-9a-f]') THEN 'bad_hex'
    WHEN exchange_version = 'v1' AND ltrim(words[1], '0') <> '' AND ltrim(words[2], '0') <> ''
        THEN 'no_collateral_leg'
    WHEN exchange_version = 'v2' AND ltrim(words[1], '0') NOT IN ('', '1') THEN 'invalid_side'
    WHEN list_max(words[3:5]) >= lpad(lower(hex(('1' || repeat('0', 38))::HUGEINT)), 64, '0')
        THEN 'amount_overflow'
END AS reason
FROM labelled
