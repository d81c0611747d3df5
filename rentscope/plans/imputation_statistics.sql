-- Medians of size columns and means of scores and host rates over distinct priced rows.
WITH d AS (
  SELECT DISTINCT * FROM listing_snapshots
), r AS (
  SELECT bedrooms, beds,
         CASE WHEN bathrooms_text IS NULL THEN NULL WHEN lower(bathrooms_text) LIKE '%half%' THEN 0.5
              ELSE TRY_CAST(regexp_extract(bathrooms_text, '(\d+\.?\d*)', 1) AS DOUBLE) END AS bathrooms_numeric,
         review_scores_rating, review_scores_cleanliness, review_scores_checkin, review_scores_communication,
         review_scores_location, review_scores_value,
         TRY_CAST(replace(host_response_rate, '%', '') AS DOUBLE) / 100 AS host_response_rate,
         TRY_CAST(replace(host_acceptance_rate, '%', '') AS DOUBLE) / 100 AS host_acceptance_rate
  FROM d WHERE TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) > 0
), s AS (
  SELECT 'bedrooms' AS "column", 'median' AS statistic, quantile_cont(bedrooms, 0.5) AS value FROM r UNION ALL
  SELECT 'beds', 'median', quantile_cont(beds, 0.5) FROM r UNION ALL
  SELECT 'bathrooms_numeric', 'median', quantile_cont(bathrooms_numeric, 0.5) FROM r UNION ALL
  SELECT 'review_scores_rating', 'mean', avg(review_scores_rating) FROM r UNION ALL
  SELECT 'review_scores_cleanliness', 'mean', avg(review_scores_cleanliness) FROM r UNION ALL
  SELECT 'review_scores_checkin', 'mean', avg(review_scores_checkin) FROM r UNION ALL
  SELECT 'review_scores_communication', 'mean', avg(review_scores_communication) FROM r UNION ALL
  SELECT 'review_scores_location', 'mean', avg(review_scores_location) FROM r UNION ALL
  SELECT 'review_scores_value', 'mean', avg(review_scores_value) FROM r UNION ALL
  SELECT 'host_response_rate', 'mean', avg(host_response_rate) FROM r UNION ALL
  SELECT 'host_acceptance_rate', 'mean', avg(host_acceptance_rate) FROM r
)
SELECT * FROM s WHERE value IS NOT NULL
