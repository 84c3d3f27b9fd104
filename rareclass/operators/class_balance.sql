-- Count, share and imbalance ratio per label value, null included.
WITH c AS (SELECT Class, count(*) AS n FROM card_txns GROUP BY Class)
SELECT Class, n, n / sum(n) OVER () AS share, max(n) OVER () / n AS imbalance_ratio FROM c
