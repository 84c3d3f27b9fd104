-- Every minority row and floor(1.0 * n_minority) majority rows by the keyed hash of 'downsample'.
WITH latest AS (SELECT id, max(ingested_at) AS t FROM card_txns GROUP BY id),
cand AS (SELECT DISTINCT c.* FROM card_txns c JOIN latest l ON c.id = l.id AND c.ingested_at = l.t),
cur AS (SELECT * FROM cand WHERE id IN (SELECT id FROM cand GROUP BY id HAVING count(*) = 1)),
lab AS (SELECT * FROM cur WHERE Class IN (0, 1)),
r AS (SELECT *, row_number() OVER (PARTITION BY Class ORDER BY h, id) AS rk, count(*) OVER (PARTITION BY Class) AS nc
  FROM (SELECT *, CAST(('0x' || substr(md5('downsample:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) AS h FROM lab)),
k AS (SELECT count(*) FILTER (WHERE Class = 0) AS n0, count(*) FILTER (WHERE Class = 1) AS n1 FROM lab),
m AS (SELECT CASE WHEN n1 <= n0 THEN 1 ELSE 0 END AS minority, least(n0, n1) AS nmin FROM k)
SELECT id, Class FROM r, m WHERE Class = m.minority OR rk <= m.nmin
