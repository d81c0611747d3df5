-- Count, mean, sample std, extremes and percentiles of parsed price per city.
WITH priced AS (
  SELECT city, TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS price
  FROM listing_snapshots
)
SELECT city, CAST(count(*) AS BIGINT) AS n, avg(price) AS mean, stddev_samp(price) AS std,
       min(price) AS min,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
       quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.9) AS p90,
       quantile_cont(price, 0.95) AS p95, quantile_cont(price, 0.99) AS p99,
       max(price) AS max
FROM priced WHERE price IS NOT NULL GROUP BY city
