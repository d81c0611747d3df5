-- Listings of the additive model in month 7 matching the default explorer facets.
SELECT listing_id, neighbourhood_cleansed, latitude, longitude, room_type, accommodates, bedrooms, predicted_price
FROM listing_scores
WHERE model_name = 'additive_axes' AND month = 7
  AND predicted_price BETWEEN 60 AND 400 AND accommodates BETWEEN 1 AND 6 AND bedrooms BETWEEN 0 AND 3
  AND room_type IN ('Entire home/apt', 'Private room') AND neighbourhood_cleansed IS NOT NULL
