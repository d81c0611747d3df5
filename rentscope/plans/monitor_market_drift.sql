-- Each scrape against all earlier ones of its city: largest gap of cumulative shares for numbers, half the summed differences of shares for text.
WITH snaps AS (
  SELECT DISTINCT ON (id, scrape_id) *, TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS asked,
         month(try_strptime(last_scraped, '%Y-%m-%d')) AS m FROM listing_snapshots
), scored AS (
  SELECT DISTINCT listing_id, month AS m, predicted_price FROM listing_scores WHERE model_name = 'additive_axes'
), base AS (
  SELECT s.* REPLACE (CASE WHEN asked > 0 THEN asked END AS asked), ln(1 + CASE WHEN asked > 0 THEN asked END) - ln(1 + predicted_price) AS err
  FROM snaps s LEFT JOIN scored p ON p.listing_id = s.id AND p.m = s.m
), vals AS (
  SELECT city, scrape_id, unnest([
    {'feature': 'price', 'num': asked, 'txt': NULL}, {'feature': 'accommodates', 'num': accommodates, 'txt': NULL},
    {'feature': 'bedrooms', 'num': bedrooms, 'txt': NULL}, {'feature': 'beds', 'num': beds, 'txt': NULL},
    {'feature': 'minimum_nights', 'num': minimum_nights, 'txt': NULL},
    {'feature': 'review_scores_rating', 'num': review_scores_rating, 'txt': NULL}, {'feature': 'price_error', 'num': err, 'txt': NULL},
    {'feature': 'room_type', 'num': NULL, 'txt': room_type}, {'feature': 'property_type', 'num': NULL, 'txt': property_type},
    {'feature': 'neighbourhood_cleansed', 'num': NULL, 'txt': neighbourhood_cleansed},
    {'feature': 'host_is_superhost', 'num': NULL, 'txt': host_is_superhost}], recursive := true)
  FROM base
), scrapes AS (
  SELECT DISTINCT city, scrape_id FROM base
), pairs AS (
  SELECT v.city, s.scrape_id, feature, num, txt, v.scrape_id = s.scrape_id AS fresh
  FROM scrapes s JOIN vals v ON v.city = s.city AND v.scrape_id <= s.scrape_id
), sums AS (
  SELECT city, scrape_id, feature, count(*) FILTER (fresh) AS r1, count(*) FILTER (NOT fresh) AS r0,
         count(coalesce(txt, CAST(num AS VARCHAR))) FILTER (fresh) AS n1, count(coalesce(txt, CAST(num AS VARCHAR))) FILTER (NOT fresh) AS n0,
         avg(num) FILTER (fresh) AS m1, avg(num) FILTER (NOT fresh) AS m0
  FROM pairs GROUP BY ALL HAVING r0 > 0
), shares AS (
  SELECT city, scrape_id, feature, num, txt, count(*) FILTER (fresh) / nullif(any_value(n1), 0) AS s1,
         count(*) FILTER (NOT fresh) / nullif(any_value(n0), 0) AS s0
  FROM pairs JOIN sums USING (city, scrape_id, feature) WHERE num IS NOT NULL OR txt IS NOT NULL GROUP BY ALL
), running AS (
  SELECT *, sum(s1 - s0) OVER (PARTITION BY city, scrape_id, feature ORDER BY num) AS gap FROM shares
), drifts AS (
  SELECT city, scrape_id, feature, CASE WHEN any_value(txt) IS NULL THEN max(abs(gap)) ELSE sum(abs(s1 - s0)) / 2 END AS drift
  FROM running GROUP BY ALL
)
SELECT city, scrape_id, feature, drift, 1 - n1 / r1 AS nulls_now, 1 - n0 / r0 AS nulls_before, m1 AS mean_now, m0 AS mean_before
FROM sums LEFT JOIN drifts USING (city, scrape_id, feature)
