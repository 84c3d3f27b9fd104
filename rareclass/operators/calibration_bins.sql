-- Ten equal-width score bins per model.
WITH latest AS (SELECT id, max(ingested_at) AS t FROM card_txns GROUP BY id),
cand AS (SELECT DISTINCT c.* FROM card_txns c JOIN latest l ON c.id = l.id AND c.ingested_at = l.t),
cur AS (SELECT * FROM cand WHERE id IN (SELECT id FROM cand GROUP BY id HAVING count(*) = 1)),
lab AS (SELECT * FROM cur WHERE Class IN (0, 1)),
s AS (SELECT DISTINCT model, txn_id, score, scored_at FROM model_scores WHERE score IS NOT NULL),
lt AS (SELECT model, txn_id, max(scored_at) AS t FROM s GROUP BY ALL),
rs AS (SELECT s.model, s.txn_id, min(s.score) AS score FROM s JOIN lt ON s.model = lt.model AND s.txn_id = lt.txn_id AND s.scored_at = lt.t
       GROUP BY ALL HAVING count(DISTINCT s.score) = 1),
ss AS (SELECT rs.model, lab.id, lab.Class, lab.Amount, rs.score FROM rs JOIN lab ON rs.txn_id = lab.id),
bins AS (SELECT model, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_score,
                avg(CASE WHEN Class = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate FROM ss GROUP BY ALL)
SELECT * FROM bins
