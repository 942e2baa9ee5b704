-- Each log once per indexing mode that it matches.
-- uses: screened_logs
SELECT mode, l.*
FROM screened_logs l, unnest(['v1', 'v2', 'all', 'both']) modes(mode)
WHERE if(
    mode IN ('v1', 'v2'),
    contract_version = mode AND exchange_version = mode,
    contract_version IS NOT NULL AND exchange_version IS NOT NULL
)
