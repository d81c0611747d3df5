-- Distance between ln(1 + predicted price) and base plus contributions.
WITH g AS (
  SELECT abs(ln(1 + predicted_price) - (p_base_log + p_location + p_size_capacity + p_quality
             + p_amenities + p_description + p_seasonality)) AS gap
  FROM listing_scores WHERE model_name = 'additive_axes'
)
SELECT CAST(count(*) AS BIGINT) AS n, avg(gap) AS mean_gap, max(gap) AS max_gap,
       CAST(count_if(gap > 1e-4) AS BIGINT) AS n_over FROM g
