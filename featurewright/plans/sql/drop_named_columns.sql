SELECT "dwelling_class", "zoning", "street_frontage_ft", "lot_area_sqft", "lot_shape", "neighborhood", "building_type", "house_style", "overall_quality", "overall_condition", "year_built", "year_remodeled", "roof_style", "exterior_cover", "masonry_type", "masonry_area", "foundation", "basement_quality", "basement_sqft", "heating_quality", "central_air", "electrical", "living_area_sqft", "bedrooms", "full_baths", "half_baths", "kitchens", "kitchen_quality", "fireplaces", "fireplace_quality", "garage_type", "garage_year_built", "garage_cars", "garage_area", "pool_area", "pool_quality", "fence", "misc_feature", "misc_value", "is_corner_lot", "month_sold", "year_sold", "sale_type", "sale_condition", "remarks", "sale_price" FROM homes
