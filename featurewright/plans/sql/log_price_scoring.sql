SELECT * FROM homes_to_price
