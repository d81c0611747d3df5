-- Occupancy-weighted squared log error and MAE per model and split.
WITH r AS (
  SELECT DISTINCT id, listing_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d FROM guest_reviews
  WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL
), c AS (
  SELECT listing_id, year(d) * 12 + month(d) AS m, month(d) AS moy, count(*) AS n FROM r GROUP BY ALL
), recent AS (SELECT * FROM c WHERE m > (SELECT max(m) FROM c) - 12),
spread AS (
  SELECT listing_id, n, CAST((moy - 1 + off) % 12 + 1 AS INTEGER) AS month
  FROM recent CROSS JOIN (VALUES (0), (1), (2)) o(off)
), w AS (
  SELECT listing_id, month, least(1.0, sum(n) / 0.5 * 3 / 90) AS weight FROM spread GROUP BY ALL
), rows AS (
  SELECT s.model_name, s.split, s.price, s.predicted_price, coalesce(w.weight, 0) AS weight
  FROM listing_scores s LEFT JOIN w ON w.listing_id = s.listing_id AND w.month = s.month
  WHERE s.price IS NOT NULL
)
SELECT model_name, split, CAST(count(*) AS BIGINT) AS n, sum(weight) AS weight_sum,
       sum(weight * pow(ln(1 + predicted_price) - ln(1 + price), 2)) / sum(weight) AS weighted_sq_log_error,
       sum(weight * abs(predicted_price - price)) / sum(weight) AS weighted_mae
FROM rows WHERE weight > 0 GROUP BY model_name, split
