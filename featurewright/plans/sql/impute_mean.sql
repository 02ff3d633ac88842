SELECT "id", coalesce(CAST("dwelling_class" AS DOUBLE), (SELECT avg(CAST("dwelling_class" AS DOUBLE)) FROM homes)) AS "dwelling_class", "zoning", coalesce(CAST(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END AS DOUBLE), (SELECT avg(CAST(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END AS DOUBLE)) FROM homes)) AS "street_frontage_ft", coalesce(CAST("lot_area_sqft" AS DOUBLE), (SELECT avg(CAST("lot_area_sqft" AS DOUBLE)) FROM homes)) AS "lot_area_sqft", "lot_shape", "neighborhood", "building_type", "house_style", coalesce(CAST("overall_quality" AS DOUBLE), (SELECT avg(CAST("overall_quality" AS DOUBLE)) FROM homes)) AS "overall_quality", coalesce(CAST("overall_condition" AS DOUBLE), (SELECT avg(CAST("overall_condition" AS DOUBLE)) FROM homes)) AS "overall_condition", coalesce(CAST("year_built" AS DOUBLE), (SELECT avg(CAST("year_built" AS DOUBLE)) FROM homes)) AS "year_built", coalesce(CAST("year_remodeled" AS DOUBLE), (SELECT avg(CAST("year_remodeled" AS DOUBLE)) FROM homes)) AS "year_remodeled", "roof_style", "exterior_cover", "masonry_type", coalesce(CAST(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END AS DOUBLE), (SELECT avg(CAST(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END AS DOUBLE)) FROM homes)) AS "masonry_area", "foundation", "basement_quality", coalesce(CAST(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END AS DOUBLE), (SELECT avg(CAST(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END AS DOUBLE)) FROM homes)) AS "basement_sqft", "heating_quality", "central_air", "electrical", coalesce(CAST("living_area_sqft" AS DOUBLE), (SELECT avg(CAST("living_area_sqft" AS DOUBLE)) FROM homes)) AS "living_area_sqft", coalesce(CAST("bedrooms" AS DOUBLE), (SELECT avg(CAST("bedrooms" AS DOUBLE)) FROM homes)) AS "bedrooms", coalesce(CAST("full_baths" AS DOUBLE), (SELECT avg(CAST("full_baths" AS DOUBLE)) FROM homes)) AS "full_baths", coalesce(CAST("half_baths" AS DOUBLE), (SELECT avg(CAST("half_baths" AS DOUBLE)) FROM homes)) AS "half_baths", coalesce(CAST("kitchens" AS DOUBLE), (SELECT avg(CAST("kitchens" AS DOUBLE)) FROM homes)) AS "kitchens", "kitchen_quality", coalesce(CAST("fireplaces" AS DOUBLE), (SELECT avg(CAST("fireplaces" AS DOUBLE)) FROM homes)) AS "fireplaces", "fireplace_quality", "garage_type", coalesce(CAST(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END AS DOUBLE), (SELECT avg(CAST(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END AS DOUBLE)) FROM homes)) AS "garage_year_built", coalesce(CAST("garage_cars" AS DOUBLE), (SELECT avg(CAST("garage_cars" AS DOUBLE)) FROM homes)) AS "garage_cars", coalesce(CAST(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END AS DOUBLE), (SELECT avg(CAST(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END AS DOUBLE)) FROM homes)) AS "garage_area", coalesce(CAST("pool_area" AS DOUBLE), (SELECT avg(CAST("pool_area" AS DOUBLE)) FROM homes)) AS "pool_area", "pool_quality", "fence", "misc_feature", coalesce(CAST("misc_value" AS DOUBLE), (SELECT avg(CAST("misc_value" AS DOUBLE)) FROM homes)) AS "misc_value", "is_corner_lot", coalesce(CAST("month_sold" AS DOUBLE), (SELECT avg(CAST("month_sold" AS DOUBLE)) FROM homes)) AS "month_sold", coalesce(CAST("year_sold" AS DOUBLE), (SELECT avg(CAST("year_sold" AS DOUBLE)) FROM homes)) AS "year_sold", "sale_type", "sale_condition", "remarks", "sale_price" FROM homes
