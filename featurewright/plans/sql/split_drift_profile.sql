WITH s AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('2019:0:' || CAST(id AS VARCHAR)), id) <= ceil(count(*) OVER () / 10) THEN 'test' ELSE 'train' END AS split FROM (SELECT * REPLACE (CASE WHEN sale_price = 0 THEN CAST('-Infinity' AS DOUBLE) WHEN sale_price < 0 THEN CAST('NaN' AS DOUBLE) ELSE ln(sale_price) END AS sale_price) FROM homes WHERE sale_price >= 0 AND NOT isnan(sale_price)))
SELECT 'dwelling_class' AS column_name, avg("dwelling_class") FILTER (WHERE split = 'train') AS train_mean, avg("dwelling_class") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "dwelling_class" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "dwelling_class" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'street_frontage_ft' AS column_name, avg(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END) FILTER (WHERE split = 'train') AS train_mean, avg(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END) FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN ("street_frontage_ft" IS NULL OR isnan("street_frontage_ft")) THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN ("street_frontage_ft" IS NULL OR isnan("street_frontage_ft")) THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'lot_area_sqft' AS column_name, avg("lot_area_sqft") FILTER (WHERE split = 'train') AS train_mean, avg("lot_area_sqft") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "lot_area_sqft" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "lot_area_sqft" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'overall_quality' AS column_name, avg("overall_quality") FILTER (WHERE split = 'train') AS train_mean, avg("overall_quality") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "overall_quality" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "overall_quality" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'overall_condition' AS column_name, avg("overall_condition") FILTER (WHERE split = 'train') AS train_mean, avg("overall_condition") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "overall_condition" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "overall_condition" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'year_built' AS column_name, avg("year_built") FILTER (WHERE split = 'train') AS train_mean, avg("year_built") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "year_built" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "year_built" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'year_remodeled' AS column_name, avg("year_remodeled") FILTER (WHERE split = 'train') AS train_mean, avg("year_remodeled") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "year_remodeled" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "year_remodeled" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'masonry_area' AS column_name, avg(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END) FILTER (WHERE split = 'train') AS train_mean, avg(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END) FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN ("masonry_area" IS NULL OR isnan("masonry_area")) THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN ("masonry_area" IS NULL OR isnan("masonry_area")) THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'basement_sqft' AS column_name, avg(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END) FILTER (WHERE split = 'train') AS train_mean, avg(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END) FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN ("basement_sqft" IS NULL OR isnan("basement_sqft")) THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN ("basement_sqft" IS NULL OR isnan("basement_sqft")) THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'living_area_sqft' AS column_name, avg("living_area_sqft") FILTER (WHERE split = 'train') AS train_mean, avg("living_area_sqft") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "living_area_sqft" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "living_area_sqft" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'bedrooms' AS column_name, avg("bedrooms") FILTER (WHERE split = 'train') AS train_mean, avg("bedrooms") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "bedrooms" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "bedrooms" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'full_baths' AS column_name, avg("full_baths") FILTER (WHERE split = 'train') AS train_mean, avg("full_baths") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "full_baths" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "full_baths" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'half_baths' AS column_name, avg("half_baths") FILTER (WHERE split = 'train') AS train_mean, avg("half_baths") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "half_baths" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "half_baths" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'kitchens' AS column_name, avg("kitchens") FILTER (WHERE split = 'train') AS train_mean, avg("kitchens") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "kitchens" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "kitchens" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'fireplaces' AS column_name, avg("fireplaces") FILTER (WHERE split = 'train') AS train_mean, avg("fireplaces") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "fireplaces" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "fireplaces" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'garage_year_built' AS column_name, avg(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END) FILTER (WHERE split = 'train') AS train_mean, avg(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END) FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN ("garage_year_built" IS NULL OR isnan("garage_year_built")) THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN ("garage_year_built" IS NULL OR isnan("garage_year_built")) THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'garage_cars' AS column_name, avg("garage_cars") FILTER (WHERE split = 'train') AS train_mean, avg("garage_cars") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "garage_cars" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "garage_cars" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'garage_area' AS column_name, avg(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END) FILTER (WHERE split = 'train') AS train_mean, avg(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END) FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN ("garage_area" IS NULL OR isnan("garage_area")) THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN ("garage_area" IS NULL OR isnan("garage_area")) THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'pool_area' AS column_name, avg("pool_area") FILTER (WHERE split = 'train') AS train_mean, avg("pool_area") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "pool_area" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "pool_area" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'misc_value' AS column_name, avg("misc_value") FILTER (WHERE split = 'train') AS train_mean, avg("misc_value") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "misc_value" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "misc_value" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'month_sold' AS column_name, avg("month_sold") FILTER (WHERE split = 'train') AS train_mean, avg("month_sold") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "month_sold" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "month_sold" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
UNION ALL
SELECT 'year_sold' AS column_name, avg("year_sold") FILTER (WHERE split = 'train') AS train_mean, avg("year_sold") FILTER (WHERE split = 'test') AS test_mean, avg(CASE WHEN "year_sold" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS train_missing, avg(CASE WHEN "year_sold" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_missing FROM s
