-- Quality of each model at every month's end, from the rows that had arrived by then.
WITH months AS (SELECT DISTINCT date_trunc('month', scored_at AT TIME ZONE 'UTC') AS month FROM model_scores WHERE scored_at IS NOT NULL),
txns AS (SELECT m.month, c.* FROM months m JOIN card_txns c ON (c.ingested_at AT TIME ZONE 'UTC') < m.month + INTERVAL 1 MONTH),
latest AS (SELECT month, id, max(ingested_at) AS t FROM txns GROUP BY ALL),
cand AS (SELECT DISTINCT c.* FROM txns c JOIN latest l ON c.month = l.month AND c.id = l.id AND c.ingested_at = l.t),
lab AS (SELECT month, id, min(Class) AS Class, min(Amount) AS Amount FROM cand GROUP BY month, id HAVING count(*) = 1 AND min(Class) IN (0, 1)),
final_latest AS (SELECT id, max(ingested_at) AS t FROM card_txns GROUP BY id),
final_cand AS (SELECT DISTINCT c.* FROM card_txns c JOIN final_latest l ON c.id = l.id AND c.ingested_at = l.t),
final AS (SELECT id, min(Class) AS final_class FROM final_cand GROUP BY id HAVING count(*) = 1),
s AS (SELECT DISTINCT m.month, model, txn_id, score, scored_at FROM months m JOIN model_scores c
      ON (c.scored_at AT TIME ZONE 'UTC') < m.month + INTERVAL 1 MONTH WHERE score IS NOT NULL),
lt AS (SELECT month, model, txn_id, max(scored_at) AS t FROM s GROUP BY ALL),
rs AS (SELECT s.month, s.model, s.txn_id, min(s.score) AS score
       FROM s JOIN lt ON s.month = lt.month AND s.model = lt.model AND s.txn_id = lt.txn_id AND s.scored_at = lt.t
       GROUP BY ALL HAVING count(DISTINCT s.score) = 1),
ss AS (SELECT rs.month, rs.model, lab.Class, rs.score, coalesce(final_class = 1 - lab.Class, false) AS turned,
              CASE WHEN lab.Amount IS NULL OR isnan(lab.Amount) THEN 0.0 ELSE lab.Amount END AS amount
       FROM rs JOIN lab ON rs.month = lab.month AND rs.txn_id = lab.id LEFT JOIN final ON final.id = lab.id),
pts AS (SELECT month, model, score, count(*) AS cnt, count(*) FILTER (WHERE Class = 1) AS pos FROM ss GROUP BY ALL),
cum AS (SELECT month, model, pos, sum(cnt) OVER w AS flagged, sum(pos) OVER w AS tp FROM pts
        WINDOW w AS (PARTITION BY month, model ORDER BY score DESC)),
ap AS (SELECT month, model, CASE WHEN sum(pos) > 0 THEN sum(pos * tp / flagged) / sum(pos) END AS ap FROM cum GROUP BY ALL),
totals AS (SELECT month, model, count(*) AS n, count(*) FILTER (WHERE Class = 1) AS positives, count(*) FILTER (WHERE turned) AS overturned,
                  sum(CASE WHEN score >= 0.5 AND Class = 0 THEN 3.0 WHEN score < 0.5 AND Class = 1 THEN amount ELSE 0.0 END) AS cost
           FROM ss GROUP BY ALL)
SELECT CAST(month AS DATE) AS month, model, n, positives, ap, cost, overturned FROM totals JOIN ap USING (month, model)
