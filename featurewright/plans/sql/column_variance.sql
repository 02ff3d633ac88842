SELECT 'dwelling_class' AS column_name, CASE WHEN min("dwelling_class") = max("dwelling_class") THEN 0.0 ELSE var_pop("dwelling_class") END AS variance FROM homes
UNION ALL
SELECT 'street_frontage_ft' AS column_name, CASE WHEN min(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END) = max(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END) THEN 0.0 ELSE var_pop(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END) END AS variance FROM homes
UNION ALL
SELECT 'lot_area_sqft' AS column_name, CASE WHEN min("lot_area_sqft") = max("lot_area_sqft") THEN 0.0 ELSE var_pop("lot_area_sqft") END AS variance FROM homes
UNION ALL
SELECT 'overall_quality' AS column_name, CASE WHEN min("overall_quality") = max("overall_quality") THEN 0.0 ELSE var_pop("overall_quality") END AS variance FROM homes
UNION ALL
SELECT 'overall_condition' AS column_name, CASE WHEN min("overall_condition") = max("overall_condition") THEN 0.0 ELSE var_pop("overall_condition") END AS variance FROM homes
UNION ALL
SELECT 'year_built' AS column_name, CASE WHEN min("year_built") = max("year_built") THEN 0.0 ELSE var_pop("year_built") END AS variance FROM homes
UNION ALL
SELECT 'year_remodeled' AS column_name, CASE WHEN min("year_remodeled") = max("year_remodeled") THEN 0.0 ELSE var_pop("year_remodeled") END AS variance FROM homes
UNION ALL
SELECT 'masonry_area' AS column_name, CASE WHEN min(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END) = max(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END) THEN 0.0 ELSE var_pop(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END) END AS variance FROM homes
UNION ALL
SELECT 'basement_sqft' AS column_name, CASE WHEN min(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END) = max(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END) THEN 0.0 ELSE var_pop(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END) END AS variance FROM homes
UNION ALL
SELECT 'living_area_sqft' AS column_name, CASE WHEN min("living_area_sqft") = max("living_area_sqft") THEN 0.0 ELSE var_pop("living_area_sqft") END AS variance FROM homes
UNION ALL
SELECT 'bedrooms' AS column_name, CASE WHEN min("bedrooms") = max("bedrooms") THEN 0.0 ELSE var_pop("bedrooms") END AS variance FROM homes
UNION ALL
SELECT 'full_baths' AS column_name, CASE WHEN min("full_baths") = max("full_baths") THEN 0.0 ELSE var_pop("full_baths") END AS variance FROM homes
UNION ALL
SELECT 'half_baths' AS column_name, CASE WHEN min("half_baths") = max("half_baths") THEN 0.0 ELSE var_pop("half_baths") END AS variance FROM homes
UNION ALL
SELECT 'kitchens' AS column_name, CASE WHEN min("kitchens") = max("kitchens") THEN 0.0 ELSE var_pop("kitchens") END AS variance FROM homes
UNION ALL
SELECT 'fireplaces' AS column_name, CASE WHEN min("fireplaces") = max("fireplaces") THEN 0.0 ELSE var_pop("fireplaces") END AS variance FROM homes
UNION ALL
SELECT 'garage_year_built' AS column_name, CASE WHEN min(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END) = max(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END) THEN 0.0 ELSE var_pop(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END) END AS variance FROM homes
UNION ALL
SELECT 'garage_cars' AS column_name, CASE WHEN min("garage_cars") = max("garage_cars") THEN 0.0 ELSE var_pop("garage_cars") END AS variance FROM homes
UNION ALL
SELECT 'garage_area' AS column_name, CASE WHEN min(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END) = max(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END) THEN 0.0 ELSE var_pop(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END) END AS variance FROM homes
UNION ALL
SELECT 'pool_area' AS column_name, CASE WHEN min("pool_area") = max("pool_area") THEN 0.0 ELSE var_pop("pool_area") END AS variance FROM homes
UNION ALL
SELECT 'misc_value' AS column_name, CASE WHEN min("misc_value") = max("misc_value") THEN 0.0 ELSE var_pop("misc_value") END AS variance FROM homes
UNION ALL
SELECT 'month_sold' AS column_name, CASE WHEN min("month_sold") = max("month_sold") THEN 0.0 ELSE var_pop("month_sold") END AS variance FROM homes
UNION ALL
SELECT 'year_sold' AS column_name, CASE WHEN min("year_sold") = max("year_sold") THEN 0.0 ELSE var_pop("year_sold") END AS variance FROM homes
UNION ALL
SELECT 'sale_price' AS column_name, CASE WHEN min(CASE WHEN NOT isnan("sale_price") THEN "sale_price" END) = max(CASE WHEN NOT isnan("sale_price") THEN "sale_price" END) THEN 0.0 ELSE var_pop(CASE WHEN NOT isnan("sale_price") THEN "sale_price" END) END AS variance FROM homes
