SELECT "id", "dwelling_class", "street_frontage_ft", "lot_area_sqft", "overall_quality", "overall_condition", "year_built", "year_remodeled", "masonry_area", "basement_sqft", "living_area_sqft", "bedrooms", "full_baths", "half_baths", "kitchens", "fireplaces", "garage_year_built", "garage_cars", "garage_area", "pool_area", "misc_value", "month_sold", "year_sold", "sale_price" FROM homes
