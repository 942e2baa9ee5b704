-- The entries of both feeds as market columns, with the reason to reject them, if any.
-- uses: listing_elements, lookup_elements
WITH fields(name, kind, lookup_name, falls_back) AS (VALUES
    ('condition_id', 'id', 'conditionId', true),
    ('question_id', 'text', 'questionID', true),
    ('question', 'text', 'question', false),
    ('description', 'text', 'description', false),
    ('market_slug', 'text', 'slug', true),
    ('end_date_iso', 'text', 'endDate', true),
    ('game_start_time', 'text', 'gameStartTime', false),
    ('active', 'flag', 'active', false),
    ('closed', 'flag', 'closed', false),
    ('archived', 'flag', 'archived', false),
    ('accepting_orders', 'flag', 'acceptingOrders', false),
    ('neg_risk', 'flag', 'negRisk', false),
    ('enable_order_book', 'flag', 'enableOrderBook', false),
    ('minimum_tick_size', 'number', 'orderPriceMinTickSize', false),
    ('minimum_order_size', 'number', 'orderMinSize', false),
    ('maker_base_fee', 'number', NULL, false),
    ('taker_base_fee', 'number', NULL, false),
    ('icon', 'text', 'icon', false)
),
chosen AS (
    SELECT 'clob' AS source, page_id AS body_id, position, name, kind, json_extract(entry, '$.' || name) AS value
    FROM listing_elements, fields
    UNION ALL
    SELECT 'gamma', response_id, position, name, kind, if(
        falls_back AND coalesce(json_extract(entry, '$.' || lookup_name)::VARCHAR, 'null')
            IN ('null', 'false', '0', '0.0', '""', '[]', '{}'),
        json_extract(entry, '$.' || name),
        json_extract(entry, '$.' || lookup_name)
    )
    FROM lookup_elements, fields
),
converted AS (
    SELECT *, coalesce(json_type(value), 'NULL') AS type, json_extract_string(value, '$') AS plain,
           if(type = 'VARCHAR', plain, NULL) AS text,
           CASE WHEN plain IS NULL OR plain = '' THEN NULL
                WHEN type = 'VARCHAR' THEN lower(trim(plain, E' \t\r\n')) IN ('true', '1', 'yes')
                ELSE plain NOT IN ('false', '[]', '{}') AND try_cast(plain AS DOUBLE) IS DISTINCT FROM 0
           END AS flag,
           CASE WHEN type = 'BOOLEAN' THEN (plain = 'true')::DOUBLE
                WHEN regexp_full_match(plain, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                    THEN try_cast(plain AS DOUBLE)
           END AS number
    FROM chosen
)
SELECT body_id, position,
       max(text) FILTER (name = 'condition_id') AS condition_id,
       max(text) FILTER (name = 'question_id') AS question_id,
       max(text) FILTER (name = 'question') AS question,
       max(text) FILTER (name = 'description') AS description,
       max(text) FILTER (name = 'market_slug') AS market_slug,
       max(text) FILTER (name = 'end_date_iso') AS end_date_iso,
       max(text) FILTER (name = 'game_start_time') AS game_start_time,
       max(flag) FILTER (name = 'active') AS active,
       max(flag) FILTER (name = 'closed') AS closed,
       max(flag) FILTER (name = 'archived') AS archived,
       max(flag) FILTER (name = 'accepting_orders') AS accepting_orders,
       max(flag) FILTER (name = 'neg_risk') AS neg_risk,
       max(flag) FILTER (name = 'enable_order_book') AS enable_order_book,
       max(number) FILTER (name = 'minimum_tick_size') AS minimum_tick_size,
       max(number) FILTER (name = 'minimum_order_size') AS minimum_order_size,
       max(number) FILTER (name = 'maker_base_fee') AS maker_base_fee,
       max(number) FILTER (name = 'taker_base_fee') AS taker_base_fee,
       max(text) FILTER (name = 'icon') AS icon,
       []::VARCHAR[] AS tags,
       source,
       CASE WHEN bool_or(kind = 'id' AND text IS NULL) THEN 'bad_condition_id'
            WHEN bool_or(kind = 'text' AND type NOT IN ('NULL', 'VARCHAR')) THEN 'bad_text'
            WHEN bool_or(kind = 'number' AND plain <> '' AND number IS NULL) THEN 'bad_float'
       END AS reason
FROM converted
GROUP BY source, body_id, position
