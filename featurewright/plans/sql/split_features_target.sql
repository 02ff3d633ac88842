SELECT id, sale_price FROM homes
