SELECT 'id' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "id" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "id") AS BIGINT) AS distinct_count, min(CAST("id" AS DOUBLE)) AS min_value, max(CAST("id" AS DOUBLE)) AS max_value, avg(CAST("id" AS DOUBLE)) AS mean, CASE WHEN min(CAST("id" AS DOUBLE)) = max(CAST("id" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("id" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'dwelling_class' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "dwelling_class" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "dwelling_class") AS BIGINT) AS distinct_count, min(CAST("dwelling_class" AS DOUBLE)) AS min_value, max(CAST("dwelling_class" AS DOUBLE)) AS max_value, avg(CAST("dwelling_class" AS DOUBLE)) AS mean, CASE WHEN min(CAST("dwelling_class" AS DOUBLE)) = max(CAST("dwelling_class" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("dwelling_class" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'zoning' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "zoning" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "zoning") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'street_frontage_ft' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("street_frontage_ft" IS NULL OR isnan("street_frontage_ft"))) AS BIGINT) AS missing, CAST(count(DISTINCT CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END) AS BIGINT) AS distinct_count, min(CAST(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END AS DOUBLE)) AS min_value, max(CAST(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END AS DOUBLE)) AS max_value, avg(CAST(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END AS DOUBLE)) AS mean, CASE WHEN min(CAST(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END AS DOUBLE)) = max(CAST(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'lot_area_sqft' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "lot_area_sqft" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "lot_area_sqft") AS BIGINT) AS distinct_count, min(CAST("lot_area_sqft" AS DOUBLE)) AS min_value, max(CAST("lot_area_sqft" AS DOUBLE)) AS max_value, avg(CAST("lot_area_sqft" AS DOUBLE)) AS mean, CASE WHEN min(CAST("lot_area_sqft" AS DOUBLE)) = max(CAST("lot_area_sqft" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("lot_area_sqft" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'lot_shape' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "lot_shape" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "lot_shape") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'neighborhood' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "neighborhood" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "neighborhood") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'building_type' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "building_type" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "building_type") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'house_style' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "house_style" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "house_style") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'overall_quality' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "overall_quality" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "overall_quality") AS BIGINT) AS distinct_count, min(CAST("overall_quality" AS DOUBLE)) AS min_value, max(CAST("overall_quality" AS DOUBLE)) AS max_value, avg(CAST("overall_quality" AS DOUBLE)) AS mean, CASE WHEN min(CAST("overall_quality" AS DOUBLE)) = max(CAST("overall_quality" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("overall_quality" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'overall_condition' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "overall_condition" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "overall_condition") AS BIGINT) AS distinct_count, min(CAST("overall_condition" AS DOUBLE)) AS min_value, max(CAST("overall_condition" AS DOUBLE)) AS max_value, avg(CAST("overall_condition" AS DOUBLE)) AS mean, CASE WHEN min(CAST("overall_condition" AS DOUBLE)) = max(CAST("overall_condition" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("overall_condition" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'year_built' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "year_built" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "year_built") AS BIGINT) AS distinct_count, min(CAST("year_built" AS DOUBLE)) AS min_value, max(CAST("year_built" AS DOUBLE)) AS max_value, avg(CAST("year_built" AS DOUBLE)) AS mean, CASE WHEN min(CAST("year_built" AS DOUBLE)) = max(CAST("year_built" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("year_built" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'year_remodeled' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "year_remodeled" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "year_remodeled") AS BIGINT) AS distinct_count, min(CAST("year_remodeled" AS DOUBLE)) AS min_value, max(CAST("year_remodeled" AS DOUBLE)) AS max_value, avg(CAST("year_remodeled" AS DOUBLE)) AS mean, CASE WHEN min(CAST("year_remodeled" AS DOUBLE)) = max(CAST("year_remodeled" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("year_remodeled" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'roof_style' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "roof_style" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "roof_style") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'exterior_cover' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "exterior_cover" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "exterior_cover") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'masonry_type' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "masonry_type" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "masonry_type") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'masonry_area' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("masonry_area" IS NULL OR isnan("masonry_area"))) AS BIGINT) AS missing, CAST(count(DISTINCT CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END) AS BIGINT) AS distinct_count, min(CAST(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END AS DOUBLE)) AS min_value, max(CAST(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END AS DOUBLE)) AS max_value, avg(CAST(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END AS DOUBLE)) AS mean, CASE WHEN min(CAST(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END AS DOUBLE)) = max(CAST(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'foundation' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "foundation" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "foundation") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'basement_quality' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "basement_quality" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "basement_quality") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'basement_sqft' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("basement_sqft" IS NULL OR isnan("basement_sqft"))) AS BIGINT) AS missing, CAST(count(DISTINCT CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END) AS BIGINT) AS distinct_count, min(CAST(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END AS DOUBLE)) AS min_value, max(CAST(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END AS DOUBLE)) AS max_value, avg(CAST(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END AS DOUBLE)) AS mean, CASE WHEN min(CAST(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END AS DOUBLE)) = max(CAST(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'heating_quality' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "heating_quality" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "heating_quality") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'central_air' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "central_air" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "central_air") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'electrical' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "electrical" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "electrical") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'living_area_sqft' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "living_area_sqft" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "living_area_sqft") AS BIGINT) AS distinct_count, min(CAST("living_area_sqft" AS DOUBLE)) AS min_value, max(CAST("living_area_sqft" AS DOUBLE)) AS max_value, avg(CAST("living_area_sqft" AS DOUBLE)) AS mean, CASE WHEN min(CAST("living_area_sqft" AS DOUBLE)) = max(CAST("living_area_sqft" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("living_area_sqft" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'bedrooms' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "bedrooms" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "bedrooms") AS BIGINT) AS distinct_count, min(CAST("bedrooms" AS DOUBLE)) AS min_value, max(CAST("bedrooms" AS DOUBLE)) AS max_value, avg(CAST("bedrooms" AS DOUBLE)) AS mean, CASE WHEN min(CAST("bedrooms" AS DOUBLE)) = max(CAST("bedrooms" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("bedrooms" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'full_baths' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "full_baths" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "full_baths") AS BIGINT) AS distinct_count, min(CAST("full_baths" AS DOUBLE)) AS min_value, max(CAST("full_baths" AS DOUBLE)) AS max_value, avg(CAST("full_baths" AS DOUBLE)) AS mean, CASE WHEN min(CAST("full_baths" AS DOUBLE)) = max(CAST("full_baths" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("full_baths" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'half_baths' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "half_baths" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "half_baths") AS BIGINT) AS distinct_count, min(CAST("half_baths" AS DOUBLE)) AS min_value, max(CAST("half_baths" AS DOUBLE)) AS max_value, avg(CAST("half_baths" AS DOUBLE)) AS mean, CASE WHEN min(CAST("half_baths" AS DOUBLE)) = max(CAST("half_baths" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("half_baths" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'kitchens' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "kitchens" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "kitchens") AS BIGINT) AS distinct_count, min(CAST("kitchens" AS DOUBLE)) AS min_value, max(CAST("kitchens" AS DOUBLE)) AS max_value, avg(CAST("kitchens" AS DOUBLE)) AS mean, CASE WHEN min(CAST("kitchens" AS DOUBLE)) = max(CAST("kitchens" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("kitchens" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'kitchen_quality' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "kitchen_quality" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "kitchen_quality") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'fireplaces' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fireplaces" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "fireplaces") AS BIGINT) AS distinct_count, min(CAST("fireplaces" AS DOUBLE)) AS min_value, max(CAST("fireplaces" AS DOUBLE)) AS max_value, avg(CAST("fireplaces" AS DOUBLE)) AS mean, CASE WHEN min(CAST("fireplaces" AS DOUBLE)) = max(CAST("fireplaces" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("fireplaces" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'fireplace_quality' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fireplace_quality" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "fireplace_quality") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'garage_type' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "garage_type" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "garage_type") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'garage_year_built' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("garage_year_built" IS NULL OR isnan("garage_year_built"))) AS BIGINT) AS missing, CAST(count(DISTINCT CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END) AS BIGINT) AS distinct_count, min(CAST(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END AS DOUBLE)) AS min_value, max(CAST(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END AS DOUBLE)) AS max_value, avg(CAST(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END AS DOUBLE)) AS mean, CASE WHEN min(CAST(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END AS DOUBLE)) = max(CAST(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'garage_cars' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "garage_cars" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "garage_cars") AS BIGINT) AS distinct_count, min(CAST("garage_cars" AS DOUBLE)) AS min_value, max(CAST("garage_cars" AS DOUBLE)) AS max_value, avg(CAST("garage_cars" AS DOUBLE)) AS mean, CASE WHEN min(CAST("garage_cars" AS DOUBLE)) = max(CAST("garage_cars" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("garage_cars" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'garage_area' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("garage_area" IS NULL OR isnan("garage_area"))) AS BIGINT) AS missing, CAST(count(DISTINCT CASE WHEN NOT isnan("garage_area") THEN "garage_area" END) AS BIGINT) AS distinct_count, min(CAST(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END AS DOUBLE)) AS min_value, max(CAST(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END AS DOUBLE)) AS max_value, avg(CAST(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END AS DOUBLE)) AS mean, CASE WHEN min(CAST(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END AS DOUBLE)) = max(CAST(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'pool_area' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "pool_area" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "pool_area") AS BIGINT) AS distinct_count, min(CAST("pool_area" AS DOUBLE)) AS min_value, max(CAST("pool_area" AS DOUBLE)) AS max_value, avg(CAST("pool_area" AS DOUBLE)) AS mean, CASE WHEN min(CAST("pool_area" AS DOUBLE)) = max(CAST("pool_area" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("pool_area" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'pool_quality' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "pool_quality" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "pool_quality") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'fence' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "fence" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "fence") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'misc_feature' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "misc_feature" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "misc_feature") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'misc_value' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "misc_value" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "misc_value") AS BIGINT) AS distinct_count, min(CAST("misc_value" AS DOUBLE)) AS min_value, max(CAST("misc_value" AS DOUBLE)) AS max_value, avg(CAST("misc_value" AS DOUBLE)) AS mean, CASE WHEN min(CAST("misc_value" AS DOUBLE)) = max(CAST("misc_value" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("misc_value" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'is_corner_lot' AS column_name, 'boolean' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "is_corner_lot" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "is_corner_lot") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'month_sold' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "month_sold" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "month_sold") AS BIGINT) AS distinct_count, min(CAST("month_sold" AS DOUBLE)) AS min_value, max(CAST("month_sold" AS DOUBLE)) AS max_value, avg(CAST("month_sold" AS DOUBLE)) AS mean, CASE WHEN min(CAST("month_sold" AS DOUBLE)) = max(CAST("month_sold" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("month_sold" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'year_sold' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "year_sold" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "year_sold") AS BIGINT) AS distinct_count, min(CAST("year_sold" AS DOUBLE)) AS min_value, max(CAST("year_sold" AS DOUBLE)) AS max_value, avg(CAST("year_sold" AS DOUBLE)) AS mean, CASE WHEN min(CAST("year_sold" AS DOUBLE)) = max(CAST("year_sold" AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST("year_sold" AS DOUBLE)) END AS variance FROM homes
UNION ALL
SELECT 'sale_type' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "sale_type" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "sale_type") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'sale_condition' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "sale_condition" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "sale_condition") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'remarks' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "remarks" IS NULL) AS BIGINT) AS missing, CAST(count(DISTINCT "remarks") AS BIGINT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance FROM homes
UNION ALL
SELECT 'sale_price' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("sale_price" IS NULL OR isnan("sale_price"))) AS BIGINT) AS missing, CAST(count(DISTINCT CASE WHEN NOT isnan("sale_price") THEN "sale_price" END) AS BIGINT) AS distinct_count, min(CAST(CASE WHEN NOT isnan("sale_price") THEN "sale_price" END AS DOUBLE)) AS min_value, max(CAST(CASE WHEN NOT isnan("sale_price") THEN "sale_price" END AS DOUBLE)) AS max_value, avg(CAST(CASE WHEN NOT isnan("sale_price") THEN "sale_price" END AS DOUBLE)) AS mean, CASE WHEN min(CAST(CASE WHEN NOT isnan("sale_price") THEN "sale_price" END AS DOUBLE)) = max(CAST(CASE WHEN NOT isnan("sale_price") THEN "sale_price" END AS DOUBLE)) THEN 0.0 ELSE var_pop(CAST(CASE WHEN NOT isnan("sale_price") THEN "sale_price" END AS DOUBLE)) END AS variance FROM homes
