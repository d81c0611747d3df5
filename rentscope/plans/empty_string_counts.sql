-- Rows equal to '' per text column of the snapshots.
SELECT column_name AS "column", CAST(count_if(v = '') AS BIGINT) AS empty
FROM (UNPIVOT (SELECT last_scraped, city, name, description, host_response_rate, host_acceptance_rate,
                      host_is_superhost, host_identity_verified, neighbourhood_cleansed, property_type,
                      room_type, bathrooms_text, amenities, price, instant_bookable
               FROM listing_snapshots)
      ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
