-- Overlap of priced snapshot ids and review listing ids.
WITH l AS (SELECT DISTINCT id FROM listing_snapshots WHERE TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) IS NOT NULL),
r AS (SELECT DISTINCT listing_id AS id FROM guest_reviews WHERE listing_id IS NOT NULL)
SELECT CAST((SELECT count(*) FROM l) AS BIGINT) AS listing_ids, CAST((SELECT count(*) FROM r) AS BIGINT) AS review_ids,
       CAST((SELECT count(*) FROM l JOIN r USING (id)) AS BIGINT) AS common,
       CAST((SELECT count(*) FROM l ANTI JOIN r USING (id)) AS BIGINT) AS only_listings,
       CAST((SELECT count(*) FROM r ANTI JOIN l USING (id)) AS BIGINT) AS only_reviews
