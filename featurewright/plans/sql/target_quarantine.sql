SELECT id, sale_price, CASE WHEN sale_price IS NULL THEN 'null' WHEN isnan(sale_price) THEN 'nan' ELSE 'negative' END AS reason
FROM homes WHERE sale_price IS NULL OR isnan(sale_price) OR sale_price < 0
