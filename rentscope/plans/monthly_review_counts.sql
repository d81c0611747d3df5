-- Distinct reviews per listing and calendar month, malformed dates dropped.
SELECT listing_id, strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m') AS year_month,
       CAST(count(DISTINCT id) AS BIGINT) AS reviews_in_month
FROM guest_reviews WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL GROUP BY ALL
