SELECT client, count(*) AS purchases, CAST(sum(price) AS BIGINT) AS spend,
       count(DISTINCT feed_id) AS feeds, min(ds) AS first_ds, max(ds) AS last_ds
FROM staged_sales WHERE client <> '' GROUP BY client
