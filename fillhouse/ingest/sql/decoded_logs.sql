-- Every well-formed log as a fill. Words become decimal text digit by digit, in three limbs of 10^30.
-- uses: screened_logs, block_times
WITH limbs AS (
    SELECT *, ('1' || repeat('0', 30))::HUGEINT AS base, [
        list_reduce(
            [[0, 0, ('0x' || digit)::INTEGER]::HUGEINT[] FOR digit IN string_split(word, '')],
            lambda n, d: [
                n[1] * 16 + (n[2] * 16 + (n[3] * 16 + d[3]) // base) // base,
                (n[2] * 16 + (n[3] * 16 + d[3]) // base) % base,
                (n[3] * 16 + d[3]) % base
            ]
        ) FOR word IN words
    ] AS numbers
    FROM screened_logs
    WHERE reason IS NULL
),
texts AS (
    SELECT *, [
        coalesce(nullif(ltrim(array_to_string([lpad(l::VARCHAR, 30, '0') FOR l IN n], ''), '0'), ''), '0')
        FOR n IN numbers
    ] AS word
    FROM limbs
)
SELECT arrival_seq, fill_hash AS transaction_hash, log_index, block_number, block_timestamp,
       lower(address) AS exchange, exchange_name, exchange_version,
       '0x' || regexp_replace(lower(topic1), '^0x', '') AS order_hash,
       '0x' || right(regexp_replace(lower(topic2), '^0x', ''), 40) AS maker,
       '0x' || right(regexp_replace(lower(topic3), '^0x', ''), 40) AS taker,
       if(word[1] = '0', 0, 1)::TINYINT AS maker_side,
       if(exchange_version = 'v2' OR word[1] = '0', word[2], word[1]) AS token_id,
       word[3]::DECIMAL(38, 0) AS maker_amount_filled,
       word[4]::DECIMAL(38, 0) AS taker_amount_filled,
       word[5]::DECIMAL(38, 0) AS fee
FROM texts LEFT JOIN block_times USING (block_number)
