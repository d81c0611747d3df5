-- Per row and axis: multiplier, percentage and dollar effect.
WITH r AS (SELECT * FROM listing_scores WHERE model_name = 'additive_axes'),
l AS (
  SELECT listing_id, month, 'location' AS axis, 'Location' AS label, p_base_log AS b, p_location AS p FROM r UNION ALL
  SELECT listing_id, month, 'size_capacity', 'Size Capacity', p_base_log, p_size_capacity FROM r UNION ALL
  SELECT listing_id, month, 'quality', 'Quality', p_base_log, p_quality FROM r UNION ALL
  SELECT listing_id, month, 'amenities', 'Amenities', p_base_log, p_amenities FROM r UNION ALL
  SELECT listing_id, month, 'description', 'Description', p_base_log, p_description FROM r UNION ALL
  SELECT listing_id, month, 'seasonality', 'Seasonality', p_base_log, p_seasonality FROM r
)
SELECT listing_id, month, axis, label, exp(p) AS multiplier, (exp(p) - 1) * 100 AS pct_effect,
       exp(b + p) - exp(b) AS dollar_effect
FROM l
