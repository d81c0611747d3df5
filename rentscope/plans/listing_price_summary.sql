-- Summary of each listing's observed monthly prices.
SELECT listing_id, CAST(count(price) AS BIGINT) AS n_months, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price, stddev_samp(price) AS std_price
FROM listing_scores WHERE model_name = 'additive_axes' AND price IS NOT NULL GROUP BY listing_id
