-- Long-form evaluation report per model; null metrics give no row.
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
        FROM pts WINDOW w AS (PARTITION BY model ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
curve AS (SELECT model, threshold, CAST(flagged AS BIGINT) AS flagged, CAST(flagged - tp AS BIGINT) AS fp,
                 CAST(positives - tp AS BIGINT) AS fn, positive_amount - tp_amount AS fn_amount FROM cum
          UNION ALL
          SELECT model, NULL, 0, 0, CAST(max(positives) AS BIGINT), max(positive_amount) FROM cum GROUP BY model),
costs AS (SELECT *, 3.0 * fp + fn_amount AS cost FROM curve),
best AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY cost, flagged) AS rn FROM costs),
bins AS (SELECT model, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_score,
                avg(CASE WHEN Class = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate FROM ss GROUP BY ALL),
ap AS (SELECT model, CAST(max(n) AS BIGINT) AS n, CAST(max(positives) AS BIGINT) AS positives,
       CASE WHEN max(positives) > 0 THEN sum(pos * tp / flagged) / max(positives) END AS ap FROM cum GROUP BY model),
c AS (SELECT model, 0.5 AS threshold,
       count(*) FILTER (WHERE score >= 0.5 AND Class = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND Class <> 1) AS fp,
       count(*) FILTER (WHERE score < 0.5 AND Class = 1) AS fn, count(*) FILTER (WHERE score < 0.5 AND Class <> 1) AS tn
FROM ss GROUP BY model),
pr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM pr),
dc AS (SELECT model, 3.0 * count(*) FILTER (WHERE score >= 0.5 AND Class <> 1)
         + coalesce(sum(CASE WHEN score < 0.5 AND Class = 1 AND Amount IS NOT NULL AND NOT isnan(Amount) THEN Amount ELSE 0.0 END), 0.0) AS cost
       FROM ss GROUP BY model),
rt AS (SELECT model, max(threshold) AS recall_threshold FROM cum WHERE positives > 0 AND tp / positives >= 0.90 GROUP BY model),
bt AS (SELECT model, threshold AS best_threshold, cost AS best_cost FROM best WHERE rn = 1),
e AS (SELECT model, sum(n * abs(mean_score - positive_rate)) / sum(n) AS ece FROM bins GROUP BY model),
br AS (SELECT model, avg((score - Class) * (score - Class)) AS brier FROM ss GROUP BY model),
wide AS (SELECT ap.model, CAST(ap.n AS DOUBLE) AS n, CAST(ap.positives AS DOUBLE) AS positives, ap.ap, f.precision, f.recall, f.f1,
                dc.cost, rt.recall_threshold, bt.best_threshold, bt.best_cost, br.brier, e.ece
         FROM ap LEFT JOIN f USING (model) LEFT JOIN dc USING (model) LEFT JOIN rt USING (model)
         LEFT JOIN bt USING (model) LEFT JOIN br USING (model) LEFT JOIN e USING (model))
SELECT model, metric, value FROM (UNPIVOT wide ON n, positives, ap, precision, recall, f1, cost, recall_threshold,
    best_threshold, best_cost, brier, ece INTO NAME metric VALUE value) WHERE value IS NOT NULL
