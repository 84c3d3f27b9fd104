-- Fraud rate of labelled current transactions per amount decile band.
WITH latest AS (SELECT id, max(ingested_at) AS t FROM card_txns GROUP BY id),
cand AS (SELECT DISTINCT c.* FROM card_txns c JOIN latest l ON c.id = l.id AND c.ingested_at = l.t),
cur AS (SELECT * FROM cand WHERE id IN (SELECT id FROM cand GROUP BY id HAVING count(*) = 1)),
v AS (SELECT Amount, Class FROM cur WHERE Class IN (0, 1) AND Amount IS NOT NULL AND NOT isnan(Amount)),
e AS (SELECT quantile_cont(Amount, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM v),
b AS (SELECT v.*, CAST(len(list_filter(e.cuts, lambda c: v.Amount > c)) AS INTEGER) AS band, e.cuts FROM v, e)
SELECT band, CASE WHEN band > 0 THEN cuts[band] END AS lower, CASE WHEN band < len(cuts) THEN cuts[band + 1] END AS upper,
       count(*) AS n, count(*) FILTER (WHERE Class = 1) AS positives,
       count(*) FILTER (WHERE Class = 1) / count(*) AS fraud_rate
FROM b GROUP BY band, cuts
