SELECT 'zoning' AS column_name, "zoning" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "zoning"
UNION ALL
SELECT 'lot_shape' AS column_name, "lot_shape" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "lot_shape"
UNION ALL
SELECT 'neighborhood' AS column_name, "neighborhood" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "neighborhood"
UNION ALL
SELECT 'building_type' AS column_name, "building_type" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "building_type"
UNION ALL
SELECT 'house_style' AS column_name, "house_style" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "house_style"
UNION ALL
SELECT 'roof_style' AS column_name, "roof_style" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "roof_style"
UNION ALL
SELECT 'exterior_cover' AS column_name, "exterior_cover" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "exterior_cover"
UNION ALL
SELECT 'masonry_type' AS column_name, "masonry_type" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "masonry_type"
UNION ALL
SELECT 'foundation' AS column_name, "foundation" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "foundation"
UNION ALL
SELECT 'basement_quality' AS column_name, "basement_quality" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "basement_quality"
UNION ALL
SELECT 'heating_quality' AS column_name, "heating_quality" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "heating_quality"
UNION ALL
SELECT 'central_air' AS column_name, "central_air" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "central_air"
UNION ALL
SELECT 'electrical' AS column_name, "electrical" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "electrical"
UNION ALL
SELECT 'kitchen_quality' AS column_name, "kitchen_quality" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "kitchen_quality"
UNION ALL
SELECT 'fireplace_quality' AS column_name, "fireplace_quality" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "fireplace_quality"
UNION ALL
SELECT 'garage_type' AS column_name, "garage_type" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "garage_type"
UNION ALL
SELECT 'pool_quality' AS column_name, "pool_quality" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "pool_quality"
UNION ALL
SELECT 'fence' AS column_name, "fence" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "fence"
UNION ALL
SELECT 'misc_feature' AS column_name, "misc_feature" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "misc_feature"
UNION ALL
SELECT 'sale_type' AS column_name, "sale_type" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "sale_type"
UNION ALL
SELECT 'sale_condition' AS column_name, "sale_condition" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes GROUP BY "sale_condition"
