SELECT column_name, CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS position FROM (
SELECT 'id' AS column_name, 0 AS pos, count(*) >= 0 AS survives FROM homes
UNION ALL
SELECT 'dwelling_class' AS column_name, 1 AS pos, count(*) FILTER (WHERE "dwelling_class" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'zoning' AS column_name, 2 AS pos, count(*) FILTER (WHERE "zoning" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'street_frontage_ft' AS column_name, 3 AS pos, count(*) FILTER (WHERE ("street_frontage_ft" IS NULL OR isnan("street_frontage_ft"))) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'lot_area_sqft' AS column_name, 4 AS pos, count(*) FILTER (WHERE "lot_area_sqft" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'lot_shape' AS column_name, 5 AS pos, count(*) FILTER (WHERE "lot_shape" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'neighborhood' AS column_name, 6 AS pos, count(*) FILTER (WHERE "neighborhood" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'building_type' AS column_name, 7 AS pos, count(*) FILTER (WHERE "building_type" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'house_style' AS column_name, 8 AS pos, count(*) FILTER (WHERE "house_style" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'overall_quality' AS column_name, 9 AS pos, count(*) FILTER (WHERE "overall_quality" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'overall_condition' AS column_name, 10 AS pos, count(*) FILTER (WHERE "overall_condition" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'year_built' AS column_name, 11 AS pos, count(*) FILTER (WHERE "year_built" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'year_remodeled' AS column_name, 12 AS pos, count(*) FILTER (WHERE "year_remodeled" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'roof_style' AS column_name, 13 AS pos, count(*) FILTER (WHERE "roof_style" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'exterior_cover' AS column_name, 14 AS pos, count(*) FILTER (WHERE "exterior_cover" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'masonry_type' AS column_name, 15 AS pos, count(*) FILTER (WHERE "masonry_type" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'masonry_area' AS column_name, 16 AS pos, count(*) FILTER (WHERE ("masonry_area" IS NULL OR isnan("masonry_area"))) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'foundation' AS column_name, 17 AS pos, count(*) FILTER (WHERE "foundation" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'basement_quality' AS column_name, 18 AS pos, count(*) FILTER (WHERE "basement_quality" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'basement_sqft' AS column_name, 19 AS pos, count(*) FILTER (WHERE ("basement_sqft" IS NULL OR isnan("basement_sqft"))) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'heating_quality' AS column_name, 20 AS pos, count(*) FILTER (WHERE "heating_quality" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'central_air' AS column_name, 21 AS pos, count(*) FILTER (WHERE "central_air" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'electrical' AS column_name, 22 AS pos, count(*) FILTER (WHERE "electrical" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'living_area_sqft' AS column_name, 23 AS pos, count(*) FILTER (WHERE "living_area_sqft" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'bedrooms' AS column_name, 24 AS pos, count(*) FILTER (WHERE "bedrooms" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'full_baths' AS column_name, 25 AS pos, count(*) FILTER (WHERE "full_baths" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'half_baths' AS column_name, 26 AS pos, count(*) FILTER (WHERE "half_baths" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'kitchens' AS column_name, 27 AS pos, count(*) FILTER (WHERE "kitchens" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'kitchen_quality' AS column_name, 28 AS pos, count(*) FILTER (WHERE "kitchen_quality" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'fireplaces' AS column_name, 29 AS pos, count(*) FILTER (WHERE "fireplaces" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'fireplace_quality' AS column_name, 30 AS pos, count(*) FILTER (WHERE "fireplace_quality" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'garage_type' AS column_name, 31 AS pos, count(*) FILTER (WHERE "garage_type" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'garage_year_built' AS column_name, 32 AS pos, count(*) FILTER (WHERE ("garage_year_built" IS NULL OR isnan("garage_year_built"))) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'garage_cars' AS column_name, 33 AS pos, count(*) FILTER (WHERE "garage_cars" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'garage_area' AS column_name, 34 AS pos, count(*) FILTER (WHERE ("garage_area" IS NULL OR isnan("garage_area"))) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'pool_area' AS column_name, 35 AS pos, count(*) FILTER (WHERE "pool_area" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'pool_quality' AS column_name, 36 AS pos, count(*) FILTER (WHERE "pool_quality" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'fence' AS column_name, 37 AS pos, count(*) FILTER (WHERE "fence" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'misc_feature' AS column_name, 38 AS pos, count(*) FILTER (WHERE "misc_feature" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'misc_value' AS column_name, 39 AS pos, count(*) FILTER (WHERE "misc_value" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'is_corner_lot' AS column_name, 40 AS pos, count(*) FILTER (WHERE "is_corner_lot" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'month_sold' AS column_name, 41 AS pos, count(*) FILTER (WHERE "month_sold" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'year_sold' AS column_name, 42 AS pos, count(*) FILTER (WHERE "year_sold" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'sale_type' AS column_name, 43 AS pos, count(*) FILTER (WHERE "sale_type" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'sale_condition' AS column_name, 44 AS pos, count(*) FILTER (WHERE "sale_condition" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'remarks' AS column_name, 45 AS pos, count(*) FILTER (WHERE "remarks" IS NULL) * 5 <= count(*) AS survives FROM homes
UNION ALL
SELECT 'sale_price' AS column_name, 46 AS pos, count(*) >= 0 AS survives FROM homes
) WHERE survives
