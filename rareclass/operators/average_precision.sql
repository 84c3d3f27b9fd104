-- Average precision per model over distinct scores.
WITH latest AS (SELECT id, max(ingested_at) AS t FROM card_txns GROUP BY id),
cand AS (SELECT DISTINCT c.* FROM card_txns c JOIN latest l ON c.id = l.id AND c.ingested_at = l.t),
cur AS (SELECT * FROM cand WHERE id IN (SELECT id FROM cand GROUP BY id HAVING count(*) = 1)),
lab AS (SELECT * FROM cur WHERE Class IN (0, 1)),
s AS (SELECT DISTINCT model, txn_id, score, scored_at FROM model_scores WHERE score IS NOT NULL),
lt AS (SELECT model, txn_id, max(scored_at) AS t FROM s GROUP BY ALL),
rs AS (SELECT s.model, s.txn_id, min(s.score) AS score FROM s JOIN lt ON s.model = lt.model AND s.txn_id = lt.txn_id AND s.scored_at = lt.t
       GROUP BY ALL HAVING count(DISTINCT s.score) = 1),
ss AS (SELECT rs.model, lab.id, lab.Class, lab.Amount, rs.score FROM rs JOIN lab ON rs.txn_id = lab.id),
pts AS (SELECT model, score AS threshold, count(*) AS cnt, count(*) FILTER (WHERE Class = 1) AS pos,
               sum(CASE WHEN Class = 1 AND Amount IS NOT NULL AND NOT isnan(Amount) THEN Amount ELSE 0.0 END) AS pos_amount
        FROM ss GROUP BY ALL),
cum AS (SELECT model, threshold, cnt, pos,
               sum(cnt) OVER w AS flagged, sum(pos) OVER w AS tp, sum(pos_amount) OVER w AS tp_amount,
               sum(cnt) OVER (PARTITION BY model) AS n, sum(pos) OVER (PARTITION BY model) AS positives,
               sum(pos_amount) OVER (PARTITION BY model) AS positive_amount
        FROM pts WINDOW w AS (PARTITION BY model ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model, CAST(max(n) AS BIGINT) AS n, CAST(max(positives) AS BIGINT) AS positives,
       CASE WHEN max(positives) > 0 THEN sum(pos * tp / flagged) / max(positives) END AS ap FROM cum GROUP BY model
