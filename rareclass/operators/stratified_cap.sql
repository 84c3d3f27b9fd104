-- Class-preserving cap of the labelled rows at 50,000 rows (keyed hash of 'cap').
WITH latest AS (SELECT id, max(ingested_at) AS t FROM card_txns GROUP BY id),
cand AS (SELECT DISTINCT c.* FROM card_txns c JOIN latest l ON c.id = l.id AND c.ingested_at = l.t),
cur AS (SELECT * FROM cand WHERE id IN (SELECT id FROM cand GROUP BY id HAVING count(*) = 1)),
lab AS (SELECT * FROM cur WHERE Class IN (0, 1)),
r AS (SELECT *, row_number() OVER (PARTITION BY Class ORDER BY h, id) AS rk, count(*) OVER (PARTITION BY Class) AS nc
  FROM (SELECT *, CAST(('0x' || substr(md5('cap:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) AS h FROM lab)),
t AS (SELECT count(*) AS n FROM lab)
SELECT id, Class FROM r, t WHERE t.n <= 50000 OR rk <= greatest(1, (nc * 50000) // t.n)
