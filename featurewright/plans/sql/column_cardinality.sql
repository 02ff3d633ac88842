SELECT 'id' AS column_name, CAST(count(DISTINCT "id") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'dwelling_class' AS column_name, CAST(count(DISTINCT "dwelling_class") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'zoning' AS column_name, CAST(count(DISTINCT "zoning") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'street_frontage_ft' AS column_name, CAST(count(DISTINCT CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END) AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'lot_area_sqft' AS column_name, CAST(count(DISTINCT "lot_area_sqft") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'lot_shape' AS column_name, CAST(count(DISTINCT "lot_shape") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'neighborhood' AS column_name, CAST(count(DISTINCT "neighborhood") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'building_type' AS column_name, CAST(count(DISTINCT "building_type") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'house_style' AS column_name, CAST(count(DISTINCT "house_style") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'overall_quality' AS column_name, CAST(count(DISTINCT "overall_quality") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'overall_condition' AS column_name, CAST(count(DISTINCT "overall_condition") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'year_built' AS column_name, CAST(count(DISTINCT "year_built") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'year_remodeled' AS column_name, CAST(count(DISTINCT "year_remodeled") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'roof_style' AS column_name, CAST(count(DISTINCT "roof_style") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'exterior_cover' AS column_name, CAST(count(DISTINCT "exterior_cover") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'masonry_type' AS column_name, CAST(count(DISTINCT "masonry_type") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'masonry_area' AS column_name, CAST(count(DISTINCT CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END) AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'foundation' AS column_name, CAST(count(DISTINCT "foundation") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'basement_quality' AS column_name, CAST(count(DISTINCT "basement_quality") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'basement_sqft' AS column_name, CAST(count(DISTINCT CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END) AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'heating_quality' AS column_name, CAST(count(DISTINCT "heating_quality") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'central_air' AS column_name, CAST(count(DISTINCT "central_air") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'electrical' AS column_name, CAST(count(DISTINCT "electrical") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'living_area_sqft' AS column_name, CAST(count(DISTINCT "living_area_sqft") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'bedrooms' AS column_name, CAST(count(DISTINCT "bedrooms") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'full_baths' AS column_name, CAST(count(DISTINCT "full_baths") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'half_baths' AS column_name, CAST(count(DISTINCT "half_baths") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'kitchens' AS column_name, CAST(count(DISTINCT "kitchens") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'kitchen_quality' AS column_name, CAST(count(DISTINCT "kitchen_quality") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'fireplaces' AS column_name, CAST(count(DISTINCT "fireplaces") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'fireplace_quality' AS column_name, CAST(count(DISTINCT "fireplace_quality") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'garage_type' AS column_name, CAST(count(DISTINCT "garage_type") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'garage_year_built' AS column_name, CAST(count(DISTINCT CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END) AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'garage_cars' AS column_name, CAST(count(DISTINCT "garage_cars") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'garage_area' AS column_name, CAST(count(DISTINCT CASE WHEN NOT isnan("garage_area") THEN "garage_area" END) AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'pool_area' AS column_name, CAST(count(DISTINCT "pool_area") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'pool_quality' AS column_name, CAST(count(DISTINCT "pool_quality") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'fence' AS column_name, CAST(count(DISTINCT "fence") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'misc_feature' AS column_name, CAST(count(DISTINCT "misc_feature") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'misc_value' AS column_name, CAST(count(DISTINCT "misc_value") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'is_corner_lot' AS column_name, CAST(count(DISTINCT "is_corner_lot") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'month_sold' AS column_name, CAST(count(DISTINCT "month_sold") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'year_sold' AS column_name, CAST(count(DISTINCT "year_sold") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'sale_type' AS column_name, CAST(count(DISTINCT "sale_type") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'sale_condition' AS column_name, CAST(count(DISTINCT "sale_condition") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'remarks' AS column_name, CAST(count(DISTINCT "remarks") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'sale_price' AS column_name, CAST(count(DISTINCT CASE WHEN NOT isnan("sale_price") THEN "sale_price" END) AS BIGINT) AS distinct_count FROM homes
