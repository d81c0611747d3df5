-- Spearman correlation: Pearson correlation of average ranks over complete rows.
WITH base AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS price,
           CAST(accommodates AS DOUBLE) AS accommodates, bedrooms, beds, bathrooms,
           CAST(minimum_nights AS DOUBLE) AS minimum_nights,
           CAST(number_of_reviews_ltm AS DOUBLE) AS number_of_reviews_ltm, review_scores_rating
    FROM listing_snapshots) s
  WHERE price IS NOT NULL AND accommodates IS NOT NULL AND bedrooms IS NOT NULL AND beds IS NOT NULL
    AND bathrooms IS NOT NULL AND minimum_nights IS NOT NULL AND number_of_reviews_ltm IS NOT NULL
    AND review_scores_rating IS NOT NULL
), long AS (
  UNPIVOT base ON price, accommodates, bedrooms, beds, bathrooms, minimum_nights,
                 number_of_reviews_ltm, review_scores_rating INTO NAME col VALUE v
), ranked AS (
  SELECT rid, col,
         rank() OVER (PARTITION BY col ORDER BY v) + (count(*) OVER (PARTITION BY col, v) - 1) / 2.0 AS r
  FROM long
), names AS (
  SELECT unnest(['price', 'accommodates', 'bedrooms', 'beds', 'bathrooms', 'minimum_nights',
                 'number_of_reviews_ltm', 'review_scores_rating']) AS col
), pairs AS (
  SELECT x.col AS a, y.col AS b, corr(CAST(x.r AS DOUBLE), CAST(y.r AS DOUBLE)) AS r
  FROM ranked x JOIN ranked y ON x.rid = y.rid GROUP BY x.col, y.col
)
SELECT na.col AS a, nb.col AS b, CASE WHEN isnan(p.r) THEN NULL ELSE p.r END AS corr
FROM names na CROSS JOIN names nb LEFT JOIN pairs p ON p.a = na.col AND p.b = nb.col
