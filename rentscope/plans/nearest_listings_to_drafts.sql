-- The five nearest listings of every draft, by comparing each draft with each listing.
WITH l AS (SELECT DISTINCT listing_id, latitude, longitude FROM listing_scores), d AS (
  SELECT draft_id, listing_id,
         min(round(2 * 3959.0 * asin(least(1.0, sqrt(
             power(sin((radians(l.latitude) - radians(n.latitude)) / 2), 2)
             + cos(radians(n.latitude)) * cos(radians(l.latitude)) * power(sin((radians(l.longitude) - radians(n.longitude)) / 2), 2)))), 6)) AS miles
  FROM listing_drafts n CROSS JOIN l GROUP BY draft_id, listing_id
)
SELECT draft_id, CAST(r AS INTEGER) AS rank, listing_id, miles
FROM (SELECT *, row_number() OVER (PARTITION BY draft_id ORDER BY miles, listing_id) AS r FROM d) WHERE r <= 5
