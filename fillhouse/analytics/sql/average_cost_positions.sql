-- Each address's trades of a token, replayed one by one.
-- uses: fill_legs
WITH histories AS (
    SELECT address, token_id,
           list({'held': (sign * size)::HUGEINT, 'cost': usd::DOUBLE, 'uncovered': 0::HUGEINT} ORDER BY place) AS moves
    FROM fill_legs
    WHERE size > 0 AND maker <> taker
    GROUP BY ALL
),
replayed AS (
    SELECT address, token_id, list_reduce(
        list_prepend({'held': 0::HUGEINT, 'cost': 0::DOUBLE, 'uncovered': 0::HUGEINT}, moves),
        lambda s, m: {
            'held': greatest(s.held + m.held, 0),
            'cost': CASE WHEN m.held > 0 THEN s.cost + m.cost
                         WHEN s.held + m.held <= 0 THEN 0
                         ELSE s.cost * (s.held + m.held)::DOUBLE / s.held::DOUBLE END,
            'uncovered': s.uncovered + greatest(-(s.held + m.held), 0)
        }
    ) AS state
    FROM histories
)
SELECT address, token_id, state.held::DOUBLE / 1e6 AS held_shares, state.cost / 1e6 AS held_cost_usd,
       state.cost / nullif(state.held, 0)::DOUBLE AS average_price, state.uncovered::DOUBLE / 1e6 AS uncovered_shares
FROM replayed
