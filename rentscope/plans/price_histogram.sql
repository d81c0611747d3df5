-- Fifty equal-width price bins per city, empty bins included.
WITH priced AS (
  SELECT city, TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS price
  FROM listing_snapshots
), bounds AS (
  SELECT city, min(price) AS lo, max(price) AS hi, count(*) AS city_rows,
         (max(price) - min(price)) / CAST(50 AS DOUBLE) AS width
  FROM priced WHERE price IS NOT NULL GROUP BY city
), binned AS (
  SELECT p.city,
         CASE WHEN b.hi = b.lo THEN 0
              ELSE least(CAST(floor((p.price - b.lo) / b.width) AS INTEGER), 49) END AS bin
  FROM priced p JOIN bounds b USING (city) WHERE p.price IS NOT NULL
), counts AS (SELECT city, bin, count(*) AS n FROM binned GROUP BY city, bin)
SELECT b.city, CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * b.width AS bin_start,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(c.n, 0) / CAST(b.city_rows AS DOUBLE) * 100 AS percent
FROM bounds b CROSS JOIN range(0, 50) g(bin)
LEFT JOIN counts c ON c.city = b.city AND c.bin = g.bin
