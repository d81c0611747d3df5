-- Distinct reviews per listing.
SELECT listing_id, CAST(count(DISTINCT id) AS BIGINT) AS total_reviews FROM guest_reviews GROUP BY listing_id
