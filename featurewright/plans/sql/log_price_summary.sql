WITH y AS (SELECT CASE WHEN sale_price = 0 THEN CAST('-Infinity' AS DOUBLE) WHEN sale_price < 0 THEN CAST('NaN' AS DOUBLE) ELSE ln(sale_price) END AS y FROM homes WHERE sale_price >= 0 AND NOT isnan(sale_price))
SELECT CAST(count(*) AS BIGINT) AS labelled, CAST(count(*) FILTER (WHERE y = '-Infinity') AS BIGINT) AS minus_infinity,
  CAST(count(*) FILTER (WHERE y <> '-Infinity') AS BIGINT) AS finite_rows,
  avg(y) FILTER (WHERE y <> '-Infinity') AS mean_log, min(y) FILTER (WHERE y <> '-Infinity') AS min_log,
  max(y) FILTER (WHERE y <> '-Infinity') AS max_log, var_pop(y) FILTER (WHERE y <> '-Infinity') AS variance_log FROM y
