-- Cost-optimal threshold chosen on validation rows and applied to test rows, per model.
WITH latest AS (SELECT id, max(ingested_at) AS t FROM card_txns GROUP BY id),
cand AS (SELECT DISTINCT c.* FROM card_txns c JOIN latest l ON c.id = l.id AND c.ingested_at = l.t),
cur AS (SELECT * FROM cand WHERE id IN (SELECT id FROM cand GROUP BY id HAVING count(*) = 1)),
lab AS (SELECT * FROM cur WHERE Class IN (0, 1)),
s AS (SELECT DISTINCT model, txn_id, score, scored_at FROM model_scores WHERE score IS NOT NULL),
lt AS (SELECT model, txn_id, max(scored_at) AS t FROM s GROUP BY ALL),
rs AS (SELECT s.model, s.txn_id, min(s.score) AS score FROM s JOIN lt ON s.model = lt.model AND s.txn_id = lt.txn_id AND s.scored_at = lt.t
       GROUP BY ALL HAVING count(DISTINCT s.score) = 1),
ss AS (SELECT rs.model, lab.id, lab.Class, lab.Amount, rs.score FROM rs JOIN lab ON rs.txn_id = lab.id),
r3 AS (SELECT *, row_number() OVER (PARTITION BY Class ORDER BY h, id) AS rk, count(*) OVER (PARTITION BY Class) AS nc
  FROM (SELECT *, CAST(('0x' || substr(md5('split:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) AS h FROM lab)),
sp AS (SELECT *, CASE WHEN rk <= (nc * 70) // 100 THEN 'train' WHEN rk <= (nc * 85) // 100 THEN 'val' ELSE 'test' END AS split FROM r3),
sv AS (SELECT ss.* FROM ss JOIN sp USING (id) WHERE sp.split = 'val'),
st AS (SELECT ss.* FROM ss JOIN sp USING (id) WHERE sp.split = 'test'),
pts AS (SELECT model, score AS threshold, count(*) AS cnt, count(*) FILTER (WHERE Class = 1) AS pos,
               sum(CASE WHEN Class = 1 AND Amount IS NOT NULL AND NOT isnan(Amount) THEN Amount ELSE 0.0 END) AS pos_amount
        FROM sv GROUP BY ALL),
cum AS (SELECT model, threshold, cnt, pos, sum(cnt) OVER w AS flagged, sum(pos) OVER w AS tp, sum(pos_amount) OVER w AS tp_amount,
               sum(pos) OVER (PARTITION BY model) AS positives, sum(pos_amount) OVER (PARTITION BY model) AS positive_amount
        FROM pts WINDOW w AS (PARTITION BY model ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
curve AS (SELECT model, threshold, CAST(flagged AS BIGINT) AS flagged, CAST(flagged - tp AS BIGINT) AS fp,
                 CAST(positives - tp AS BIGINT) AS fn, positive_amount - tp_amount AS fn_amount FROM cum
          UNION ALL
          SELECT model, NULL, 0, 0, CAST(max(positives) AS BIGINT), max(positive_amount) FROM cum GROUP BY model),
costs AS (SELECT *, 3.0 * fp + fn_amount AS cost FROM curve),
best AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY cost, flagged) AS rn FROM costs),
ch AS (SELECT model, threshold, cost AS val_cost FROM best WHERE rn = 1),
ap AS (SELECT st.model,
              count(*) FILTER (WHERE coalesce(st.score >= ch.threshold, false) AND Class = 1) AS tp,
              count(*) FILTER (WHERE coalesce(st.score >= ch.threshold, false) AND Class <> 1) AS fp,
              count(*) FILTER (WHERE NOT coalesce(st.score >= ch.threshold, false) AND Class = 1) AS fn,
              coalesce(sum(CASE WHEN NOT coalesce(st.score >= ch.threshold, false) AND Class = 1 AND Amount IS NOT NULL AND NOT isnan(Amount) THEN Amount ELSE 0.0 END), 0.0) AS fn_amount
       FROM st JOIN ch USING (model) GROUP BY st.model)
SELECT ch.model, ch.threshold, ch.val_cost, 3.0 * ap.fp + ap.fn_amount AS test_cost,
       CASE WHEN ap.tp + ap.fn > 0 THEN ap.tp / (ap.tp + ap.fn) END AS test_recall,
       CASE WHEN ap.tp + ap.fp > 0 THEN ap.tp / (ap.tp + ap.fp) END AS test_precision
FROM ch LEFT JOIN ap USING (model)
