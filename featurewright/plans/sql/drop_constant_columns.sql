SELECT 'dwelling_class' AS column_name, coalesce(max("dwelling_class") > min("dwelling_class"), false) AS kept FROM homes
UNION ALL
SELECT 'zoning' AS column_name, coalesce(max("zoning") > min("zoning"), false) AS kept FROM homes
UNION ALL
SELECT 'street_frontage_ft' AS column_name, coalesce(max(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END) > min(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END), false) AS kept FROM homes
UNION ALL
SELECT 'lot_area_sqft' AS column_name, coalesce(max("lot_area_sqft") > min("lot_area_sqft"), false) AS kept FROM homes
UNION ALL
SELECT 'lot_shape' AS column_name, coalesce(max("lot_shape") > min("lot_shape"), false) AS kept FROM homes
UNION ALL
SELECT 'neighborhood' AS column_name, coalesce(max("neighborhood") > min("neighborhood"), false) AS kept FROM homes
UNION ALL
SELECT 'building_type' AS column_name, coalesce(max("building_type") > min("building_type"), false) AS kept FROM homes
UNION ALL
SELECT 'house_style' AS column_name, coalesce(max("house_style") > min("house_style"), false) AS kept FROM homes
UNION ALL
SELECT 'overall_quality' AS column_name, coalesce(max("overall_quality") > min("overall_quality"), false) AS kept FROM homes
UNION ALL
SELECT 'overall_condition' AS column_name, coalesce(max("overall_condition") > min("overall_condition"), false) AS kept FROM homes
UNION ALL
SELECT 'year_built' AS column_name, coalesce(max("year_built") > min("year_built"), false) AS kept FROM homes
UNION ALL
SELECT 'year_remodeled' AS column_name, coalesce(max("year_remodeled") > min("year_remodeled"), false) AS kept FROM homes
UNION ALL
SELECT 'roof_style' AS column_name, coalesce(max("roof_style") > min("roof_style"), false) AS kept FROM homes
UNION ALL
SELECT 'exterior_cover' AS column_name, coalesce(max("exterior_cover") > min("exterior_cover"), false) AS kept FROM homes
UNION ALL
SELECT 'masonry_type' AS column_name, coalesce(max("masonry_type") > min("masonry_type"), false) AS kept FROM homes
UNION ALL
SELECT 'masonry_area' AS column_name, coalesce(max(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END) > min(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END), false) AS kept FROM homes
UNION ALL
SELECT 'foundation' AS column_name, coalesce(max("foundation") > min("foundation"), false) AS kept FROM homes
UNION ALL
SELECT 'basement_quality' AS column_name, coalesce(max("basement_quality") > min("basement_quality"), false) AS kept FROM homes
UNION ALL
SELECT 'basement_sqft' AS column_name, coalesce(max(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END) > min(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END), false) AS kept FROM homes
UNION ALL
SELECT 'heating_quality' AS column_name, coalesce(max("heating_quality") > min("heating_quality"), false) AS kept FROM homes
UNION ALL
SELECT 'central_air' AS column_name, coalesce(max("central_air") > min("central_air"), false) AS kept FROM homes
UNION ALL
SELECT 'electrical' AS column_name, coalesce(max("electrical") > min("electrical"), false) AS kept FROM homes
UNION ALL
SELECT 'living_area_sqft' AS column_name, coalesce(max("living_area_sqft") > min("living_area_sqft"), false) AS kept FROM homes
UNION ALL
SELECT 'bedrooms' AS column_name, coalesce(max("bedrooms") > min("bedrooms"), false) AS kept FROM homes
UNION ALL
SELECT 'full_baths' AS column_name, coalesce(max("full_baths") > min("full_baths"), false) AS kept FROM homes
UNION ALL
SELECT 'half_baths' AS column_name, coalesce(max("half_baths") > min("half_baths"), false) AS kept FROM homes
UNION ALL
SELECT 'kitchens' AS column_name, coalesce(max("kitchens") > min("kitchens"), false) AS kept FROM homes
UNION ALL
SELECT 'kitchen_quality' AS column_name, coalesce(max("kitchen_quality") > min("kitchen_quality"), false) AS kept FROM homes
UNION ALL
SELECT 'fireplaces' AS column_name, coalesce(max("fireplaces") > min("fireplaces"), false) AS kept FROM homes
UNION ALL
SELECT 'fireplace_quality' AS column_name, coalesce(max("fireplace_quality") > min("fireplace_quality"), false) AS kept FROM homes
UNION ALL
SELECT 'garage_type' AS column_name, coalesce(max("garage_type") > min("garage_type"), false) AS kept FROM homes
UNION ALL
SELECT 'garage_year_built' AS column_name, coalesce(max(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END) > min(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END), false) AS kept FROM homes
UNION ALL
SELECT 'garage_cars' AS column_name, coalesce(max("garage_cars") > min("garage_cars"), false) AS kept FROM homes
UNION ALL
SELECT 'garage_area' AS column_name, coalesce(max(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END) > min(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END), false) AS kept FROM homes
UNION ALL
SELECT 'pool_area' AS column_name, coalesce(max("pool_area") > min("pool_area"), false) AS kept FROM homes
UNION ALL
SELECT 'pool_quality' AS column_name, coalesce(max("pool_quality") > min("pool_quality"), false) AS kept FROM homes
UNION ALL
SELECT 'fence' AS column_name, coalesce(max("fence") > min("fence"), false) AS kept FROM homes
UNION ALL
SELECT 'misc_feature' AS column_name, coalesce(max("misc_feature") > min("misc_feature"), false) AS kept FROM homes
UNION ALL
SELECT 'misc_value' AS column_name, coalesce(max("misc_value") > min("misc_value"), false) AS kept FROM homes
UNION ALL
SELECT 'is_corner_lot' AS column_name, coalesce(max("is_corner_lot") > min("is_corner_lot"), false) AS kept FROM homes
UNION ALL
SELECT 'month_sold' AS column_name, coalesce(max("month_sold") > min("month_sold"), false) AS kept FROM homes
UNION ALL
SELECT 'year_sold' AS column_name, coalesce(max("year_sold") > min("year_sold"), false) AS kept FROM homes
UNION ALL
SELECT 'sale_type' AS column_name, coalesce(max("sale_type") > min("sale_type"), false) AS kept FROM homes
UNION ALL
SELECT 'sale_condition' AS column_name, coalesce(max("sale_condition") > min("sale_condition"), false) AS kept FROM homes
UNION ALL
SELECT 'remarks' AS column_name, coalesce(max("remarks") > min("remarks"), false) AS kept FROM homes
