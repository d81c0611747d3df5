-- Share of absolute log contribution per similarity axis (location excluded).
WITH r AS (
  SELECT listing_id, month, p_size_capacity AS a1, p_quality AS a2, p_amenities AS a3, p_description AS a4,
         p_seasonality AS a5,
         abs(p_size_capacity) + abs(p_quality) + abs(p_amenities) + abs(p_description) + abs(p_seasonality) AS s
  FROM listing_scores WHERE model_name = 'additive_axes'
), l AS (
  SELECT listing_id, month, 'size_capacity' AS axis, a1 AS p, s FROM r UNION ALL
  SELECT listing_id, month, 'quality', a2, s FROM r UNION ALL
  SELECT listing_id, month, 'amenities', a3, s FROM r UNION ALL
  SELECT listing_id, month, 'description', a4, s FROM r UNION ALL
  SELECT listing_id, month, 'seasonality', a5, s FROM r
)
SELECT listing_id, month, axis, CASE WHEN s = 0 THEN 0.2 ELSE abs(p) / s END AS weight FROM l
