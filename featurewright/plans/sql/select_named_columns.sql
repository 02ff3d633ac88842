SELECT id, "zoning", "lot_shape", "neighborhood", "building_type", "house_style", "roof_style", "exterior_cover", "masonry_type", "foundation", "basement_quality", "heating_quality", "central_air", "electrical", "kitchen_quality", "fireplace_quality", "garage_type", "pool_quality", "fence", "misc_feature", "sale_type", "sale_condition", "remarks", "dwelling_class", "street_frontage_ft", "lot_area_sqft", "overall_quality", "overall_condition", "year_built", "year_remodeled", "masonry_area", "basement_sqft", "living_area_sqft", "bedrooms", "full_baths", "half_baths", "kitchens", "fireplaces", "garage_year_built", "garage_cars", "garage_area", "pool_area", "misc_value", "month_sold", "year_sold" FROM homes
