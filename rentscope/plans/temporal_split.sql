-- Snapshot rows split by scrape month around 2025-06.
SELECT id, scrape_id, strftime(try_strptime(last_scraped, '%Y-%m-%d'), '%Y-%m') AS year_month,
       CASE WHEN strftime(try_strptime(last_scraped, '%Y-%m-%d'), '%Y-%m') < '2025-06' THEN 'train' ELSE 'val' END AS split
FROM listing_snapshots WHERE try_strptime(last_scraped, '%Y-%m-%d') IS NOT NULL
