-- Rows of the stock load per raw category and region.
SELECT category, region, count(*) AS row_count
FROM raw_inventory
GROUP BY category, region
