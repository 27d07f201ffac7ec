SELECT feed_id, ds, count(*) AS records, CAST(sum(price) AS BIGINT) AS revenue,
       count(DISTINCT CASE WHEN client <> '' THEN client END) AS clients,
       count(*) FILTER (WHERE client = '') AS anonymous
FROM staged_sales GROUP BY feed_id, ds
