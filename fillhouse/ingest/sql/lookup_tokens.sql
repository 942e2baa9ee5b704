-- The token ids of valid look-up entries, each with the outcome at its place.
-- uses: lookup_markets
WITH texts AS (
    SELECT response_id, position, condition_id,
           if(
               json_extract(entry, '$.clobTokenIds')::VARCHAR NOT IN ('null', '""', '[]'),
               json_extract_string(entry, '$.clobTokenIds'),
               json_extract_string(entry, '$.clob_token_ids')
           ) AS ids,
           json_extract_string(entry, '$.outcomes') AS outcomes
    FROM lookup_markets JOIN lookup_elements USING (response_id, position)
),
lists AS (
    SELECT *, json_extract(if(json_valid(ids), ids, NULL), '$[*]') AS id_list,
           json_extract_string(if(json_valid(outcomes), outcomes, NULL), '$[*]') AS outcome_list
    FROM texts
)
SELECT response_id, position, json_extract_string(id, '$') AS token_id, condition_id,
       outcome_list[place] AS outcome, (place - 1)::INTEGER AS outcome_index,
       NULL::DOUBLE AS price, NULL::BOOLEAN AS winner
FROM (SELECT *, unnest(id_list) AS id, generate_subscripts(id_list, 1) AS place FROM lists)
WHERE id::VARCHAR NOT IN ('null', '""', '0', '0.0')
