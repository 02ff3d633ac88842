WITH a AS (SELECT id FROM homes), b AS (SELECT id FROM homes_to_price)
SELECT 'homes' AS table_name, CAST((SELECT count(*) FROM a) AS BIGINT) AS rows, CAST((SELECT count(*) FROM a WHERE id IS NULL) AS BIGINT) AS null_ids,
  CAST((SELECT count(*) FROM (SELECT id FROM a WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS duplicate_ids,
  CAST((SELECT count(DISTINCT id) FROM a WHERE id IN (SELECT id FROM b)) AS BIGINT) AS shared_ids
UNION ALL
SELECT 'homes_to_price', CAST((SELECT count(*) FROM b) AS BIGINT), CAST((SELECT count(*) FROM b WHERE id IS NULL) AS BIGINT),
  CAST((SELECT count(*) FROM (SELECT id FROM b WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT),
  CAST((SELECT count(DISTINCT id) FROM b WHERE id IN (SELECT id FROM a)) AS BIGINT)
