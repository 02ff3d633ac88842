SELECT "id", "dwelling_class", coalesce("zoning", (SELECT "zoning" FROM homes WHERE "zoning" IS NOT NULL GROUP BY "zoning" ORDER BY count(*) DESC, "zoning" LIMIT 1)) AS "zoning", "street_frontage_ft", "lot_area_sqft", coalesce("lot_shape", (SELECT "lot_shape" FROM homes WHERE "lot_shape" IS NOT NULL GROUP BY "lot_shape" ORDER BY count(*) DESC, "lot_shape" LIMIT 1)) AS "lot_shape", coalesce("neighborhood", (SELECT "neighborhood" FROM homes WHERE "neighborhood" IS NOT NULL GROUP BY "neighborhood" ORDER BY count(*) DESC, "neighborhood" LIMIT 1)) AS "neighborhood", coalesce("building_type", (SELECT "building_type" FROM homes WHERE "building_type" IS NOT NULL GROUP BY "building_type" ORDER BY count(*) DESC, "building_type" LIMIT 1)) AS "building_type", coalesce("house_style", (SELECT "house_style" FROM homes WHERE "house_style" IS NOT NULL GROUP BY "house_style" ORDER BY count(*) DESC, "house_style" LIMIT 1)) AS "house_style", "overall_quality", "overall_condition", "year_built", "year_remodeled", coalesce("roof_style", (SELECT "roof_style" FROM homes WHERE "roof_style" IS NOT NULL GROUP BY "roof_style" ORDER BY count(*) DESC, "roof_style" LIMIT 1)) AS "roof_style", coalesce("exterior_cover", (SELECT "exterior_cover" FROM homes WHERE "exterior_cover" IS NOT NULL GROUP BY "exterior_cover" ORDER BY count(*) DESC, "exterior_cover" LIMIT 1)) AS "exterior_cover", coalesce("masonry_type", (SELECT "masonry_type" FROM homes WHERE "masonry_type" IS NOT NULL GROUP BY "masonry_type" ORDER BY count(*) DESC, "masonry_type" LIMIT 1)) AS "masonry_type", "masonry_area", coalesce("foundation", (SELECT "foundation" FROM homes WHERE "foundation" IS NOT NULL GROUP BY "foundation" ORDER BY count(*) DESC, "foundation" LIMIT 1)) AS "foundation", coalesce("basement_quality", (SELECT "basement_quality" FROM homes WHERE "basement_quality" IS NOT NULL GROUP BY "basement_quality" ORDER BY count(*) DESC, "basement_quality" LIMIT 1)) AS "basement_quality", "basement_sqft", coalesce("heating_quality", (SELECT "heating_quality" FROM homes WHERE "heating_quality" IS NOT NULL GROUP BY "heating_quality" ORDER BY count(*) DESC, "heating_quality" LIMIT 1)) AS "heating_quality", coalesce("central_air", (SELECT "central_air" FROM homes WHERE "central_air" IS NOT NULL GROUP BY "central_air" ORDER BY count(*) DESC, "central_air" LIMIT 1)) AS "central_air", coalesce("electrical", (SELECT "electrical" FROM homes WHERE "electrical" IS NOT NULL GROUP BY "electrical" ORDER BY count(*) DESC, "electrical" LIMIT 1)) AS "electrical", "living_area_sqft", "bedrooms", "full_baths", "half_baths", "kitchens", coalesce("kitchen_quality", (SELECT "kitchen_quality" FROM homes WHERE "kitchen_quality" IS NOT NULL GROUP BY "kitchen_quality" ORDER BY count(*) DESC, "kitchen_quality" LIMIT 1)) AS "kitchen_quality", "fireplaces", coalesce("fireplace_quality", (SELECT "fireplace_quality" FROM homes WHERE "fireplace_quality" IS NOT NULL GROUP BY "fireplace_quality" ORDER BY count(*) DESC, "fireplace_quality" LIMIT 1)) AS "fireplace_quality", coalesce("garage_type", (SELECT "garage_type" FROM homes WHERE "garage_type" IS NOT NULL GROUP BY "garage_type" ORDER BY count(*) DESC, "garage_type" LIMIT 1)) AS "garage_type", "garage_year_built", "garage_cars", "garage_area", "pool_area", coalesce("pool_quality", (SELECT "pool_quality" FROM homes WHERE "pool_quality" IS NOT NULL GROUP BY "pool_quality" ORDER BY count(*) DESC, "pool_quality" LIMIT 1)) AS "pool_quality", coalesce("fence", (SELECT "fence" FROM homes WHERE "fence" IS NOT NULL GROUP BY "fence" ORDER BY count(*) DESC, "fence" LIMIT 1)) AS "fence", coalesce("misc_feature", (SELECT "misc_feature" FROM homes WHERE "misc_feature" IS NOT NULL GROUP BY "misc_feature" ORDER BY count(*) DESC, "misc_feature" LIMIT 1)) AS "misc_feature", "misc_value", "is_corner_lot", "month_sold", "year_sold", coalesce("sale_type", (SELECT "sale_type" FROM homes WHERE "sale_type" IS NOT NULL GROUP BY "sale_type" ORDER BY count(*) DESC, "sale_type" LIMIT 1)) AS "sale_type", coalesce("sale_condition", (SELECT "sale_condition" FROM homes WHERE "sale_condition" IS NOT NULL GROUP BY "sale_condition" ORDER BY count(*) DESC, "sale_condition" LIMIT 1)) AS "sale_condition", coalesce("remarks", (SELECT "remarks" FROM homes WHERE "remarks" IS NOT NULL GROUP BY "remarks" ORDER BY count(*) DESC, "remarks" LIMIT 1)) AS "remarks", "sale_price" FROM homes
