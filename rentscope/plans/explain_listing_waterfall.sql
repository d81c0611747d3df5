-- Multiplicative waterfall from the neighbourhood base through the six axes.
WITH r AS (SELECT * FROM listing_scores WHERE model_name = 'additive_axes'),
l AS (
  SELECT listing_id, month, 1 AS step, 'location' AS axis, p_base_log AS b, p_location AS p FROM r UNION ALL
  SELECT listing_id, month, 2, 'size_capacity', p_base_log, p_size_capacity FROM r UNION ALL
  SELECT listing_id, month, 3, 'quality', p_base_log, p_quality FROM r UNION ALL
  SELECT listing_id, month, 4, 'amenities', p_base_log, p_amenities FROM r UNION ALL
  SELECT listing_id, month, 5, 'description', p_base_log, p_description FROM r UNION ALL
  SELECT listing_id, month, 6, 'seasonality', p_base_log, p_seasonality FROM r
), c AS (
  SELECT *, exp(b + sum(p) OVER (PARTITION BY listing_id, month ORDER BY step ROWS UNBOUNDED PRECEDING)) AS cum,
         count(p) OVER (PARTITION BY listing_id, month ORDER BY step ROWS UNBOUNDED PRECEDING) AS seen
  FROM l
)
SELECT listing_id, month, CAST(step AS INTEGER) AS step, axis, exp(p) AS factor,
       CASE WHEN seen = step THEN cum - coalesce(lag(cum) OVER (PARTITION BY listing_id, month ORDER BY step), exp(b)) END AS step_amount,
       CASE WHEN seen = step THEN cum END AS cumulative
FROM c
