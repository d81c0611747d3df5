-- Exact distinct non-null values per snapshot column.
SELECT c AS "column", CAST(nd AS BIGINT) AS n_distinct FROM (
  SELECT 'id' AS c, count(DISTINCT id) AS nd FROM listing_snapshots UNION ALL
  SELECT 'scrape_id', count(DISTINCT scrape_id) FROM listing_snapshots UNION ALL
  SELECT 'last_scraped', count(DISTINCT last_scraped) FROM listing_snapshots UNION ALL
  SELECT 'city', count(DISTINCT city) FROM listing_snapshots UNION ALL
  SELECT 'name', count(DISTINCT name) FROM listing_snapshots UNION ALL
  SELECT 'description', count(DISTINCT description) FROM listing_snapshots UNION ALL
  SELECT 'host_id', count(DISTINCT host_id) FROM listing_snapshots UNION ALL
  SELECT 'host_response_rate', count(DISTINCT host_response_rate) FROM listing_snapshots UNION ALL
  SELECT 'host_acceptance_rate', count(DISTINCT host_acceptance_rate) FROM listing_snapshots UNION ALL
  SELECT 'host_is_superhost', count(DISTINCT host_is_superhost) FROM listing_snapshots UNION ALL
  SELECT 'host_identity_verified', count(DISTINCT host_identity_verified) FROM listing_snapshots UNION ALL
  SELECT 'neighbourhood_cleansed', count(DISTINCT neighbourhood_cleansed) FROM listing_snapshots UNION ALL
  SELECT 'latitude', count(DISTINCT latitude) FROM listing_snapshots UNION ALL
  SELECT 'longitude', count(DISTINCT longitude) FROM listing_snapshots UNION ALL
  SELECT 'property_type', count(DISTINCT property_type) FROM listing_snapshots UNION ALL
  SELECT 'room_type', count(DISTINCT room_type) FROM listing_snapshots UNION ALL
  SELECT 'accommodates', count(DISTINCT accommodates) FROM listing_snapshots UNION ALL
  SELECT 'bathrooms', count(DISTINCT bathrooms) FROM listing_snapshots UNION ALL
  SELECT 'bathrooms_text', count(DISTINCT bathrooms_text) FROM listing_snapshots UNION ALL
  SELECT 'bedrooms', count(DISTINCT bedrooms) FROM listing_snapshots UNION ALL
  SELECT 'beds', count(DISTINCT beds) FROM listing_snapshots UNION ALL
  SELECT 'amenities', count(DISTINCT amenities) FROM listing_snapshots UNION ALL
  SELECT 'price', count(DISTINCT price) FROM listing_snapshots UNION ALL
  SELECT 'minimum_nights', count(DISTINCT minimum_nights) FROM listing_snapshots UNION ALL
  SELECT 'number_of_reviews_ltm', count(DISTINCT number_of_reviews_ltm) FROM listing_snapshots UNION ALL
  SELECT 'review_scores_rating', count(DISTINCT review_scores_rating) FROM listing_snapshots UNION ALL
  SELECT 'review_scores_accuracy', count(DISTINCT review_scores_accuracy) FROM listing_snapshots UNION ALL
  SELECT 'review_scores_cleanliness', count(DISTINCT review_scores_cleanliness) FROM listing_snapshots UNION ALL
  SELECT 'review_scores_checkin', count(DISTINCT review_scores_checkin) FROM listing_snapshots UNION ALL
  SELECT 'review_scores_communication', count(DISTINCT review_scores_communication) FROM listing_snapshots UNION ALL
  SELECT 'review_scores_location', count(DISTINCT review_scores_location) FROM listing_snapshots UNION ALL
  SELECT 'review_scores_value', count(DISTINCT review_scores_value) FROM listing_snapshots UNION ALL
  SELECT 'instant_bookable', count(DISTINCT instant_bookable) FROM listing_snapshots
) x
