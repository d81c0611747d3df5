-- Validation MAE per model by room type, property type and the ten most common neighbourhoods.
WITH v AS (
  SELECT *, abs(predicted_price - price) AS abs_err FROM listing_scores
  WHERE price IS NOT NULL AND split = 'val'
), top AS (
  SELECT neighbourhood_cleansed FROM v WHERE neighbourhood_cleansed IS NOT NULL
  GROUP BY neighbourhood_cleansed ORDER BY count(*) DESC, neighbourhood_cleansed COLLATE "C" LIMIT 10
), long AS (
  SELECT model_name, 'room_type' AS dimension, room_type AS value, abs_err FROM v UNION ALL
  SELECT model_name, 'property_type', property_type, abs_err FROM v UNION ALL
  SELECT model_name, 'neighbourhood', neighbourhood_cleansed, abs_err FROM v
  WHERE neighbourhood_cleansed IN (SELECT neighbourhood_cleansed FROM top)
)
SELECT model_name, dimension, value, CAST(count(*) AS BIGINT) AS n, avg(abs_err) AS mae
FROM long WHERE value IS NOT NULL GROUP BY model_name, dimension, value
