-- Neighbourhood-and-month baseline with month and global fallbacks.
WITH train AS (
  SELECT * FROM listing_scores WHERE model_name = 'additive_axes' AND split = 'train' AND price > 0
), nm AS (SELECT neighbourhood_cleansed, month, ln(1 + avg(price)) AS v FROM train GROUP BY ALL),
mm AS (SELECT month, ln(1 + avg(price)) AS v FROM train GROUP BY ALL),
a AS (SELECT * FROM listing_scores WHERE model_name = 'additive_axes' AND price > 0),
g AS (SELECT avg(ln(1 + price)) AS v FROM a)
SELECT a.listing_id, a.month, a.split, coalesce(nm.v, mm.v, g.v) AS baseline,
       CASE WHEN nm.v IS NOT NULL THEN 'neighbourhood_month' WHEN mm.v IS NOT NULL THEN 'month' ELSE 'global' END AS baseline_level,
       ln(1 + a.price) - coalesce(nm.v, mm.v, g.v) AS target_log_deviation
FROM a LEFT JOIN nm ON nm.neighbourhood_cleansed = a.neighbourhood_cleansed AND nm.month = a.month
LEFT JOIN mm ON mm.month = a.month CROSS JOIN g
