SELECT 'id' AS column_name, avg(CASE WHEN "id" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'dwelling_class' AS column_name, avg(CASE WHEN "dwelling_class" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'zoning' AS column_name, avg(CASE WHEN "zoning" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'street_frontage_ft' AS column_name, avg(CASE WHEN ("street_frontage_ft" IS NULL OR isnan("street_frontage_ft")) THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'lot_area_sqft' AS column_name, avg(CASE WHEN "lot_area_sqft" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'lot_shape' AS column_name, avg(CASE WHEN "lot_shape" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'neighborhood' AS column_name, avg(CASE WHEN "neighborhood" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'building_type' AS column_name, avg(CASE WHEN "building_type" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'house_style' AS column_name, avg(CASE WHEN "house_style" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'overall_quality' AS column_name, avg(CASE WHEN "overall_quality" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'overall_condition' AS column_name, avg(CASE WHEN "overall_condition" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'year_built' AS column_name, avg(CASE WHEN "year_built" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'year_remodeled' AS column_name, avg(CASE WHEN "year_remodeled" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'roof_style' AS column_name, avg(CASE WHEN "roof_style" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'exterior_cover' AS column_name, avg(CASE WHEN "exterior_cover" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'masonry_type' AS column_name, avg(CASE WHEN "masonry_type" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'masonry_area' AS column_name, avg(CASE WHEN ("masonry_area" IS NULL OR isnan("masonry_area")) THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'foundation' AS column_name, avg(CASE WHEN "foundation" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'basement_quality' AS column_name, avg(CASE WHEN "basement_quality" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'basement_sqft' AS column_name, avg(CASE WHEN ("basement_sqft" IS NULL OR isnan("basement_sqft")) THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'heating_quality' AS column_name, avg(CASE WHEN "heating_quality" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'central_air' AS column_name, avg(CASE WHEN "central_air" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'electrical' AS column_name, avg(CASE WHEN "electrical" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'living_area_sqft' AS column_name, avg(CASE WHEN "living_area_sqft" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'bedrooms' AS column_name, avg(CASE WHEN "bedrooms" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'full_baths' AS column_name, avg(CASE WHEN "full_baths" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'half_baths' AS column_name, avg(CASE WHEN "half_baths" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'kitchens' AS column_name, avg(CASE WHEN "kitchens" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'kitchen_quality' AS column_name, avg(CASE WHEN "kitchen_quality" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'fireplaces' AS column_name, avg(CASE WHEN "fireplaces" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'fireplace_quality' AS column_name, avg(CASE WHEN "fireplace_quality" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'garage_type' AS column_name, avg(CASE WHEN "garage_type" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'garage_year_built' AS column_name, avg(CASE WHEN ("garage_year_built" IS NULL OR isnan("garage_year_built")) THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'garage_cars' AS column_name, avg(CASE WHEN "garage_cars" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'garage_area' AS column_name, avg(CASE WHEN ("garage_area" IS NULL OR isnan("garage_area")) THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'pool_area' AS column_name, avg(CASE WHEN "pool_area" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'pool_quality' AS column_name, avg(CASE WHEN "pool_quality" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'fence' AS column_name, avg(CASE WHEN "fence" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'misc_feature' AS column_name, avg(CASE WHEN "misc_feature" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'misc_value' AS column_name, avg(CASE WHEN "misc_value" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'is_corner_lot' AS column_name, avg(CASE WHEN "is_corner_lot" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'month_sold' AS column_name, avg(CASE WHEN "month_sold" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'year_sold' AS column_name, avg(CASE WHEN "year_sold" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'sale_type' AS column_name, avg(CASE WHEN "sale_type" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'sale_condition' AS column_name, avg(CASE WHEN "sale_condition" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'remarks' AS column_name, avg(CASE WHEN "remarks" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
UNION ALL
SELECT 'sale_price' AS column_name, avg(CASE WHEN ("sale_price" IS NULL OR isnan("sale_price")) THEN 1.0 ELSE 0.0 END) AS null_fraction FROM homes
