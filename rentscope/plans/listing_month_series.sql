-- Observed and predicted price per listing and month, unobserved months left out.
SELECT listing_id, month, price, predicted_price FROM listing_scores
WHERE model_name = 'additive_axes' AND price IS NOT NULL ORDER BY listing_id, month
