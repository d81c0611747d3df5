-- Neighbourhood baseline ln(1 + mean train price) and the fallback row.
WITH per AS (
  SELECT neighbourhood_cleansed, ln(1 + avg(price)) AS log_mean, CAST(count(*) AS BIGINT) AS n_rows
  FROM listing_scores WHERE model_name = 'additive_axes' AND split = 'train' AND price > 0
  GROUP BY neighbourhood_cleansed
)
SELECT * FROM per
UNION ALL SELECT NULL, avg(log_mean), CAST(sum(n_rows) AS BIGINT) FROM per
