-- What each token of a settled market pays.
SELECT token_id, if(winner, 1, 0) AS payout
FROM tokens
WHERE condition_id IN (SELECT condition_id FROM tokens WHERE winner)
