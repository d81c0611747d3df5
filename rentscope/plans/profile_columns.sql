-- Per column: Spark type name, non-null count and row count.
WITH t AS (SELECT * FROM listing_snapshots), n AS (SELECT count(*) AS rows FROM t)
SELECT c AS "column", dt AS data_type, CAST(nn AS BIGINT) AS non_null, CAST(n.rows AS BIGINT) AS rows
FROM (
  SELECT 'id' AS c, 'bigint' AS dt, count(id) AS nn FROM t UNION ALL
  SELECT 'scrape_id', 'bigint', count(scrape_id) FROM t UNION ALL
  SELECT 'last_scraped', 'string', count(last_scraped) FROM t UNION ALL
  SELECT 'city', 'string', count(city) FROM t UNION ALL
  SELECT 'name', 'string', count(name) FROM t UNION ALL
  SELECT 'description', 'string', count(description) FROM t UNION ALL
  SELECT 'host_id', 'bigint', count(host_id) FROM t UNION ALL
  SELECT 'host_response_rate', 'string', count(host_response_rate) FROM t UNION ALL
  SELECT 'host_acceptance_rate', 'string', count(host_acceptance_rate) FROM t UNION ALL
  SELECT 'host_is_superhost', 'string', count(host_is_superhost) FROM t UNION ALL
  SELECT 'host_identity_verified', 'string', count(host_identity_verified) FROM t UNION ALL
  SELECT 'neighbourhood_cleansed', 'string', count(neighbourhood_cleansed) FROM t UNION ALL
  SELECT 'latitude', 'double', count(latitude) FROM t UNION ALL
  SELECT 'longitude', 'double', count(longitude) FROM t UNION ALL
  SELECT 'property_type', 'string', count(property_type) FROM t UNION ALL
  SELECT 'room_type', 'string', count(room_type) FROM t UNION ALL
  SELECT 'accommodates', 'int', count(accommodates) FROM t UNION ALL
  SELECT 'bathrooms', 'double', count(bathrooms) FROM t UNION ALL
  SELECT 'bathrooms_text', 'string', count(bathrooms_text) FROM t UNION ALL
  SELECT 'bedrooms', 'double', count(bedrooms) FROM t UNION ALL
  SELECT 'beds', 'double', count(beds) FROM t UNION ALL
  SELECT 'amenities', 'string', count(amenities) FROM t UNION ALL
  SELECT 'price', 'string', count(price) FROM t UNION ALL
  SELECT 'minimum_nights', 'int', count(minimum_nights) FROM t UNION ALL
  SELECT 'number_of_reviews_ltm', 'int', count(number_of_reviews_ltm) FROM t UNION ALL
  SELECT 'review_scores_rating', 'double', count(review_scores_rating) FROM t UNION ALL
  SELECT 'review_scores_accuracy', 'double', count(review_scores_accuracy) FROM t UNION ALL
  SELECT 'review_scores_cleanliness', 'double', count(review_scores_cleanliness) FROM t UNION ALL
  SELECT 'review_scores_checkin', 'double', count(review_scores_checkin) FROM t UNION ALL
  SELECT 'review_scores_communication', 'double', count(review_scores_communication) FROM t UNION ALL
  SELECT 'review_scores_location', 'double', count(review_scores_location) FROM t UNION ALL
  SELECT 'review_scores_value', 'double', count(review_scores_value) FROM t UNION ALL
  SELECT 'instant_bookable', 'string', count(instant_bookable) FROM t
) x CROSS JOIN n
