-- Predicted price against the neighbourhood's typical price.
SELECT listing_id, month, exp(p_base_log) - 1 AS neighbourhood_price,
       predicted_price - (exp(p_base_log) - 1) AS delta,
       CASE WHEN exp(p_base_log) - 1 <> 0
            THEN (predicted_price - (exp(p_base_log) - 1)) / (exp(p_base_log) - 1) * 100 END AS delta_pct
FROM listing_scores WHERE model_name = 'additive_axes'
