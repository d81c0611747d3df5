-- Quantile and equal-width price bins of observed additive-model rows.
WITH r AS (SELECT listing_id, month, price FROM listing_scores WHERE model_name = 'additive_axes' AND price > 0),
s AS (
  SELECT list_sort(list_distinct([quantile_cont(price, 0.0), quantile_cont(price, 0.1), quantile_cont(price, 0.2),
          quantile_cont(price, 0.3), quantile_cont(price, 0.4), quantile_cont(price, 0.5), quantile_cont(price, 0.6),
          quantile_cont(price, 0.7), quantile_cont(price, 0.8), quantile_cont(price, 0.9), quantile_cont(price, 1.0)])) AS e,
         min(price) AS lo, max(price) AS hi
  FROM r
)
SELECT r.listing_id, r.month, r.price,
       CAST(len(list_filter(e[2:len(e) - 1], lambda x: x < r.price)) AS INTEGER) AS quantile_bin,
       CAST(CASE WHEN hi = lo THEN 0 ELSE least(9, greatest(0, CAST(ceil((r.price - lo) / ((hi - lo) / 10)) AS INTEGER) - 1)) END AS INTEGER) AS width_bin
FROM r CROSS JOIN s
