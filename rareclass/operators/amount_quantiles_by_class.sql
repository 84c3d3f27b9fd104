-- Exact amount quantiles per class.
WITH v AS (SELECT Class, Amount FROM card_txns WHERE Class IN (0, 1) AND Amount IS NOT NULL AND NOT isnan(Amount)),
q AS (SELECT Class, quantile_cont(Amount, [0.01, 0.25, 0.5, 0.75, 0.99]) AS qs, count(*) AS n FROM v GROUP BY Class)
SELECT CAST(Class AS INTEGER) AS Class, unnest([0.01::DOUBLE, 0.25, 0.5, 0.75, 0.99]) AS p, unnest(qs) AS value, n FROM q
