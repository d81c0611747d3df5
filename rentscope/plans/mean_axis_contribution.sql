-- Mean validation log contribution per axis of the additive model.
WITH r AS (SELECT * FROM listing_scores WHERE model_name = 'additive_axes' AND split = 'val'),
m AS (
  SELECT 'location' AS axis, avg(p_location) AS mean_contribution FROM r UNION ALL
  SELECT 'size_capacity', avg(p_size_capacity) FROM r UNION ALL
  SELECT 'quality', avg(p_quality) FROM r UNION ALL
  SELECT 'amenities', avg(p_amenities) FROM r UNION ALL
  SELECT 'description', avg(p_description) FROM r UNION ALL
  SELECT 'seasonality', avg(p_seasonality) FROM r
)
SELECT axis, mean_contribution, exp(mean_contribution) AS mean_factor,
       CAST(row_number() OVER (ORDER BY mean_contribution DESC, axis) AS INTEGER) AS position
FROM m
