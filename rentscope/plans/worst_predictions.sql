-- The three validation rows with the largest percentage error.
SELECT listing_id, month, price, predicted_price,
       abs(predicted_price - price) / (price + 1e-6) * 100 AS ape,
       exp(p_location) AS factor_location, exp(p_size_capacity) AS factor_size_capacity,
       exp(p_quality) AS factor_quality, exp(p_amenities) AS factor_amenities,
       exp(p_description) AS factor_description, exp(p_seasonality) AS factor_seasonality
FROM listing_scores
WHERE model_name = 'additive_axes' AND split = 'val' AND price IS NOT NULL
ORDER BY ape DESC, listing_id, month LIMIT 3
