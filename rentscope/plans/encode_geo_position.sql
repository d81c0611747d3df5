-- 32-value sinusoidal encoding of each listing's coordinates.
WITH p AS (SELECT DISTINCT listing_id, latitude, longitude FROM listing_scores)
SELECT listing_id, latitude, longitude,
       list_concat(
         list_transform(range(16), lambda i: CASE WHEN i % 2 = 0 THEN sin(latitude / 90 * 10000 * exp(-ln(10000) / 16 * (i - i % 2)))
                                           ELSE cos(latitude / 90 * 10000 * exp(-ln(10000) / 16 * (i - i % 2))) END),
         list_transform(range(16), lambda i: CASE WHEN i % 2 = 0 THEN sin(longitude / 180 * 10000 * exp(-ln(10000) / 16 * (i - i % 2)))
                                           ELSE cos(longitude / 180 * 10000 * exp(-ln(10000) / 16 * (i - i % 2))) END)) AS geo
FROM p
