-- Every listing times months 1..12 with each observed price of that month.
WITH s AS (
  SELECT DISTINCT * FROM listing_snapshots WHERE try_strptime(last_scraped, '%Y-%m-%d') IS NOT NULL
), r AS (SELECT *, CAST(strptime(last_scraped, '%Y-%m-%d') AS DATE) AS d FROM s),
firsts AS (
  SELECT id, host_id, neighbourhood_cleansed, latitude, longitude, room_type, accommodates FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY d, scrape_id) AS rn FROM r) WHERE rn = 1
), rating AS (
  SELECT id, review_scores_rating AS rating FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY d, scrape_id) AS rn FROM r
    WHERE review_scores_rating IS NOT NULL) WHERE rn = 1
), obs AS (
  SELECT id, CAST(month(d) AS INTEGER) AS month, TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS price FROM r
), train AS (SELECT DISTINCT listing_id FROM listing_scores WHERE split = 'train'),
m AS (SELECT f.*, CAST(g.month AS INTEGER) AS month FROM firsts f CROSS JOIN range(1, 13) g(month))
SELECT m.id, m.month, m.host_id, m.neighbourhood_cleansed, m.latitude, m.longitude, m.room_type, m.accommodates,
       o.price, CASE WHEN t.listing_id IS NOT NULL THEN 'train' ELSE 'val' END AS split,
       coalesce(rt.rating, (SELECT avg(review_scores_rating) FROM r)) AS review_scores_rating
FROM m LEFT JOIN obs o ON o.id = m.id AND o.month = m.month
LEFT JOIN train t ON t.listing_id = m.id
LEFT JOIN rating rt ON rt.id = m.id
