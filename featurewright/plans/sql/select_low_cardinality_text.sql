SELECT * FROM (
SELECT 'zoning' AS column_name, CAST(count(DISTINCT "zoning") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'lot_shape' AS column_name, CAST(count(DISTINCT "lot_shape") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'neighborhood' AS column_name, CAST(count(DISTINCT "neighborhood") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'building_type' AS column_name, CAST(count(DISTINCT "building_type") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'house_style' AS column_name, CAST(count(DISTINCT "house_style") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'roof_style' AS column_name, CAST(count(DISTINCT "roof_style") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'exterior_cover' AS column_name, CAST(count(DISTINCT "exterior_cover") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'masonry_type' AS column_name, CAST(count(DISTINCT "masonry_type") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'foundation' AS column_name, CAST(count(DISTINCT "foundation") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'basement_quality' AS column_name, CAST(count(DISTINCT "basement_quality") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'heating_quality' AS column_name, CAST(count(DISTINCT "heating_quality") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'central_air' AS column_name, CAST(count(DISTINCT "central_air") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'electrical' AS column_name, CAST(count(DISTINCT "electrical") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'kitchen_quality' AS column_name, CAST(count(DISTINCT "kitchen_quality") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'fireplace_quality' AS column_name, CAST(count(DISTINCT "fireplace_quality") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'garage_type' AS column_name, CAST(count(DISTINCT "garage_type") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'pool_quality' AS column_name, CAST(count(DISTINCT "pool_quality") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'fence' AS column_name, CAST(count(DISTINCT "fence") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'misc_feature' AS column_name, CAST(count(DISTINCT "misc_feature") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'sale_type' AS column_name, CAST(count(DISTINCT "sale_type") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'sale_condition' AS column_name, CAST(count(DISTINCT "sale_condition") AS BIGINT) AS distinct_count FROM homes
UNION ALL
SELECT 'remarks' AS column_name, CAST(count(DISTINCT "remarks") AS BIGINT) AS distinct_count FROM homes
) WHERE distinct_count < 10
