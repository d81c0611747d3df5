-- The dearest validation row of the additive model: what each axis alone adds to the base price.
WITH d AS (
  SELECT *, exp(p_base_log) - 1 AS base_price FROM listing_scores
  WHERE model_name = 'additive_axes' AND split = 'val' AND price IS NOT NULL
  ORDER BY price DESC, listing_id, month LIMIT 1
), axes AS (
  SELECT d.*, unnest(['location', 'size_capacity', 'quality', 'amenities', 'description', 'seasonality']) AS axis,
         unnest([p_location, p_size_capacity, p_quality, p_amenities, p_description, p_seasonality]) AS p
  FROM d
)
SELECT listing_id, month, name, neighbourhood_cleansed, price, predicted_price, base_price, axis,
       exp(p_base_log + p) - 1 - base_price AS contribution
FROM axes
