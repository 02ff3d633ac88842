SELECT 'zoning' AS column_name, "zoning" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "zoning" IS NOT NULL AND "zoning" NOT IN (SELECT "zoning" FROM homes WHERE "zoning" IS NOT NULL) GROUP BY "zoning"
UNION ALL
SELECT 'lot_shape' AS column_name, "lot_shape" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "lot_shape" IS NOT NULL AND "lot_shape" NOT IN (SELECT "lot_shape" FROM homes WHERE "lot_shape" IS NOT NULL) GROUP BY "lot_shape"
UNION ALL
SELECT 'neighborhood' AS column_name, "neighborhood" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "neighborhood" IS NOT NULL AND "neighborhood" NOT IN (SELECT "neighborhood" FROM homes WHERE "neighborhood" IS NOT NULL) GROUP BY "neighborhood"
UNION ALL
SELECT 'building_type' AS column_name, "building_type" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "building_type" IS NOT NULL AND "building_type" NOT IN (SELECT "building_type" FROM homes WHERE "building_type" IS NOT NULL) GROUP BY "building_type"
UNION ALL
SELECT 'house_style' AS column_name, "house_style" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "house_style" IS NOT NULL AND "house_style" NOT IN (SELECT "house_style" FROM homes WHERE "house_style" IS NOT NULL) GROUP BY "house_style"
UNION ALL
SELECT 'roof_style' AS column_name, "roof_style" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "roof_style" IS NOT NULL AND "roof_style" NOT IN (SELECT "roof_style" FROM homes WHERE "roof_style" IS NOT NULL) GROUP BY "roof_style"
UNION ALL
SELECT 'exterior_cover' AS column_name, "exterior_cover" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "exterior_cover" IS NOT NULL AND "exterior_cover" NOT IN (SELECT "exterior_cover" FROM homes WHERE "exterior_cover" IS NOT NULL) GROUP BY "exterior_cover"
UNION ALL
SELECT 'masonry_type' AS column_name, "masonry_type" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "masonry_type" IS NOT NULL AND "masonry_type" NOT IN (SELECT "masonry_type" FROM homes WHERE "masonry_type" IS NOT NULL) GROUP BY "masonry_type"
UNION ALL
SELECT 'foundation' AS column_name, "foundation" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "foundation" IS NOT NULL AND "foundation" NOT IN (SELECT "foundation" FROM homes WHERE "foundation" IS NOT NULL) GROUP BY "foundation"
UNION ALL
SELECT 'basement_quality' AS column_name, "basement_quality" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "basement_quality" IS NOT NULL AND "basement_quality" NOT IN (SELECT "basement_quality" FROM homes WHERE "basement_quality" IS NOT NULL) GROUP BY "basement_quality"
UNION ALL
SELECT 'heating_quality' AS column_name, "heating_quality" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "heating_quality" IS NOT NULL AND "heating_quality" NOT IN (SELECT "heating_quality" FROM homes WHERE "heating_quality" IS NOT NULL) GROUP BY "heating_quality"
UNION ALL
SELECT 'central_air' AS column_name, "central_air" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "central_air" IS NOT NULL AND "central_air" NOT IN (SELECT "central_air" FROM homes WHERE "central_air" IS NOT NULL) GROUP BY "central_air"
UNION ALL
SELECT 'electrical' AS column_name, "electrical" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "electrical" IS NOT NULL AND "electrical" NOT IN (SELECT "electrical" FROM homes WHERE "electrical" IS NOT NULL) GROUP BY "electrical"
UNION ALL
SELECT 'kitchen_quality' AS column_name, "kitchen_quality" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "kitchen_quality" IS NOT NULL AND "kitchen_quality" NOT IN (SELECT "kitchen_quality" FROM homes WHERE "kitchen_quality" IS NOT NULL) GROUP BY "kitchen_quality"
UNION ALL
SELECT 'fireplace_quality' AS column_name, "fireplace_quality" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "fireplace_quality" IS NOT NULL AND "fireplace_quality" NOT IN (SELECT "fireplace_quality" FROM homes WHERE "fireplace_quality" IS NOT NULL) GROUP BY "fireplace_quality"
UNION ALL
SELECT 'garage_type' AS column_name, "garage_type" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "garage_type" IS NOT NULL AND "garage_type" NOT IN (SELECT "garage_type" FROM homes WHERE "garage_type" IS NOT NULL) GROUP BY "garage_type"
UNION ALL
SELECT 'pool_quality' AS column_name, "pool_quality" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "pool_quality" IS NOT NULL AND "pool_quality" NOT IN (SELECT "pool_quality" FROM homes WHERE "pool_quality" IS NOT NULL) GROUP BY "pool_quality"
UNION ALL
SELECT 'fence' AS column_name, "fence" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "fence" IS NOT NULL AND "fence" NOT IN (SELECT "fence" FROM homes WHERE "fence" IS NOT NULL) GROUP BY "fence"
UNION ALL
SELECT 'misc_feature' AS column_name, "misc_feature" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "misc_feature" IS NOT NULL AND "misc_feature" NOT IN (SELECT "misc_feature" FROM homes WHERE "misc_feature" IS NOT NULL) GROUP BY "misc_feature"
UNION ALL
SELECT 'sale_type' AS column_name, "sale_type" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "sale_type" IS NOT NULL AND "sale_type" NOT IN (SELECT "sale_type" FROM homes WHERE "sale_type" IS NOT NULL) GROUP BY "sale_type"
UNION ALL
SELECT 'sale_condition' AS column_name, "sale_condition" AS level, CAST(count(*) AS BIGINT) AS rows FROM homes_to_price WHERE "sale_condition" IS NOT NULL AND "sale_condition" NOT IN (SELECT "sale_condition" FROM homes WHERE "sale_condition" IS NOT NULL) GROUP BY "sale_condition"
