WITH m AS (SELECT id, 'zoning' AS column_name, "zoning" AS v FROM homes
UNION ALL
SELECT id, 'lot_shape' AS column_name, "lot_shape" AS v FROM homes
UNION ALL
SELECT id, 'building_type' AS column_name, "building_type" AS v FROM homes
UNION ALL
SELECT id, 'house_style' AS column_name, "house_style" AS v FROM homes
UNION ALL
SELECT id, 'roof_style' AS column_name, "roof_style" AS v FROM homes
UNION ALL
SELECT id, 'foundation' AS column_name, "foundation" AS v FROM homes
UNION ALL
SELECT id, 'heating_quality' AS column_name, "heating_quality" AS v FROM homes
UNION ALL
SELECT id, 'central_air' AS column_name, "central_air" AS v FROM homes
UNION ALL
SELECT id, 'kitchen_quality' AS column_name, "kitchen_quality" AS v FROM homes
UNION ALL
SELECT id, 'sale_type' AS column_name, "sale_type" AS v FROM homes
UNION ALL
SELECT id, 'sale_condition' AS column_name, "sale_condition" AS v FROM homes),
levels AS (SELECT column_name, v AS level FROM m WHERE v IS NOT NULL GROUP BY column_name, v),
firsts AS (SELECT column_name, min(level) AS first_level FROM levels GROUP BY column_name),
kept AS (SELECT l.column_name, l.level FROM levels l JOIN firsts f USING (column_name) WHERE l.level <> f.first_level)
SELECT m.id, k.column_name || '_' || k.level AS feature, CAST(coalesce(m.v = k.level, false) AS INTEGER) AS value
FROM m JOIN kept k USING (column_name)
