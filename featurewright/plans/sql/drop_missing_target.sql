SELECT * FROM homes WHERE sale_price IS NOT NULL AND NOT isnan(sale_price)
