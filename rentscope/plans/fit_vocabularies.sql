-- Sorted distinct training values per categorical column, numbered from 1.
WITH t AS (SELECT * FROM listing_scores WHERE model_name = 'additive_axes' AND split = 'train'),
long AS (
  SELECT DISTINCT 'neighbourhood_cleansed' AS "column", CAST(NULL AS DOUBLE) AS num, neighbourhood_cleansed AS value FROM t UNION
  SELECT DISTINCT 'property_type', NULL, property_type FROM t UNION
  SELECT DISTINCT 'room_type', NULL, room_type FROM t UNION
  SELECT DISTINCT 'bedrooms', CAST(bedrooms AS DOUBLE), CAST(bedrooms AS VARCHAR) FROM t UNION
  SELECT DISTINCT 'beds', CAST(beds AS DOUBLE), CAST(beds AS VARCHAR) FROM t UNION
  SELECT DISTINCT 'bathrooms', bathrooms, CAST(bathrooms AS VARCHAR) FROM t
)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY num, value COLLATE "C") AS INTEGER) AS idx
FROM long WHERE value IS NOT NULL
