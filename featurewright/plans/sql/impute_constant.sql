SELECT "id", coalesce("dwelling_class", 0) AS "dwelling_class", coalesce("zoning", 'missing_value') AS "zoning", coalesce(CASE WHEN NOT isnan("street_frontage_ft") THEN "street_frontage_ft" END, 0) AS "street_frontage_ft", coalesce("lot_area_sqft", 0) AS "lot_area_sqft", coalesce("lot_shape", 'missing_value') AS "lot_shape", coalesce("neighborhood", 'missing_value') AS "neighborhood", coalesce("building_type", 'missing_value') AS "building_type", coalesce("house_style", 'missing_value') AS "house_style", coalesce("overall_quality", 0) AS "overall_quality", coalesce("overall_condition", 0) AS "overall_condition", coalesce("year_built", 0) AS "year_built", coalesce("year_remodeled", 0) AS "year_remodeled", coalesce("roof_style", 'missing_value') AS "roof_style", coalesce("exterior_cover", 'missing_value') AS "exterior_cover", coalesce("masonry_type", 'missing_value') AS "masonry_type", coalesce(CASE WHEN NOT isnan("masonry_area") THEN "masonry_area" END, 0) AS "masonry_area", coalesce("foundation", 'missing_value') AS "foundation", coalesce("basement_quality", 'missing_value') AS "basement_quality", coalesce(CASE WHEN NOT isnan("basement_sqft") THEN "basement_sqft" END, 0) AS "basement_sqft", coalesce("heating_quality", 'missing_value') AS "heating_quality", coalesce("central_air", 'missing_value') AS "central_air", coalesce("electrical", 'missing_value') AS "electrical", coalesce("living_area_sqft", 0) AS "living_area_sqft", coalesce("bedrooms", 0) AS "bedrooms", coalesce("full_baths", 0) AS "full_baths", coalesce("half_baths", 0) AS "half_baths", coalesce("kitchens", 0) AS "kitchens", coalesce("kitchen_quality", 'missing_value') AS "kitchen_quality", coalesce("fireplaces", 0) AS "fireplaces", coalesce("fireplace_quality", 'missing_value') AS "fireplace_quality", coalesce("garage_type", 'missing_value') AS "garage_type", coalesce(CASE WHEN NOT isnan("garage_year_built") THEN "garage_year_built" END, 0) AS "garage_year_built", coalesce("garage_cars", 0) AS "garage_cars", coalesce(CASE WHEN NOT isnan("garage_area") THEN "garage_area" END, 0) AS "garage_area", coalesce("pool_area", 0) AS "pool_area", coalesce("pool_quality", 'missing_value') AS "pool_quality", coalesce("fence", 'missing_value') AS "fence", coalesce("misc_feature", 'missing_value') AS "misc_feature", coalesce("misc_value", 0) AS "misc_value", "is_corner_lot", coalesce("month_sold", 0) AS "month_sold", coalesce("year_sold", 0) AS "year_sold", coalesce("sale_type", 'missing_value') AS "sale_type", coalesce("sale_condition", 'missing_value') AS "sale_condition", coalesce("remarks", 'missing_value') AS "remarks", "sale_price" FROM homes
