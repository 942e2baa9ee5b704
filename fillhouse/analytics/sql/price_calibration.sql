-- Prices against payouts, per tenth of the price range.
-- uses: fill_terms, token_payouts
SELECT least(usd::HUGEINT * 10 // size::HUGEINT, 9)::INTEGER AS bucket, count(*) AS fills,
       avg(price) AS mean_price, avg(payout) AS win_rate, avg((price - payout) ** 2) AS brier
FROM fill_terms JOIN token_payouts USING (token_id)
WHERE size > 0 AND usd <= size
GROUP BY ALL
