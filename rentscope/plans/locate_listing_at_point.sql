-- Resolve three map clicks to listings: a match within 0.001 degrees, else the nearest.
WITH pts(point_id, plat, plon) AS (
  VALUES (1, CAST(41.305 AS DOUBLE), CAST(-72.452 AS DOUBLE)), (2, CAST(44.118 AS DOUBLE), CAST(-78.207 AS DOUBLE)),
         (3, CAST(0.0 AS DOUBLE), CAST(0.0 AS DOUBLE))
), l AS (SELECT DISTINCT listing_id, latitude, longitude FROM listing_scores),
c AS (
  SELECT p.point_id, l.listing_id,
         abs(l.latitude - p.plat) < 0.001 AND abs(l.longitude - p.plon) < 0.001 AS near,
         sqrt(pow(l.latitude - p.plat, 2) + pow(l.longitude - p.plon, 2)) AS d
  FROM pts p CROSS JOIN l
), r AS (
  SELECT *, row_number() OVER (PARTITION BY point_id
                               ORDER BY near DESC, CASE WHEN near THEN 0 ELSE d END, listing_id) AS rn
  FROM c
)
SELECT CAST(point_id AS INTEGER) AS point_id, listing_id, near AS matched, d AS distance_deg FROM r WHERE rn = 1
