-- Mean and sample standard deviation of numeric features on training rows.
WITH t AS (
  SELECT CAST(accommodates AS DOUBLE) AS accommodates, CAST(bedrooms AS DOUBLE) AS bedrooms,
         CAST(beds AS DOUBLE) AS beds, bathrooms, review_scores_rating, ln(1 + total_reviews) AS total_reviews_log
  FROM listing_scores WHERE model_name = 'additive_axes' AND split = 'train'
)
SELECT 'accommodates' AS "column", avg(accommodates) AS mean, stddev_samp(accommodates) AS std FROM t UNION ALL
SELECT 'bedrooms', avg(bedrooms), stddev_samp(bedrooms) FROM t UNION ALL
SELECT 'beds', avg(beds), stddev_samp(beds) FROM t UNION ALL
SELECT 'bathrooms', avg(bathrooms), stddev_samp(bathrooms) FROM t UNION ALL
SELECT 'review_scores_rating', avg(review_scores_rating), stddev_samp(review_scores_rating) FROM t UNION ALL
SELECT 'total_reviews_log', avg(total_reviews_log), stddev_samp(total_reviews_log) FROM t
