SELECT * EXCLUDE (split) FROM (SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('2019:0:' || CAST(id AS VARCHAR)), id) <= ceil(count(*) OVER () / 10) THEN 'test' ELSE 'train' END AS split FROM (SELECT * REPLACE (CASE WHEN sale_price = 0 THEN CAST('-Infinity' AS DOUBLE) WHEN sale_price < 0 THEN CAST('NaN' AS DOUBLE) ELSE ln(sale_price) END AS sale_price) FROM homes WHERE sale_price >= 0 AND NOT isnan(sale_price))) WHERE split = 'test'
