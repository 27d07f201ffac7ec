WITH r AS (SELECT DISTINCT response_id, feed_id, ds, status, elapsed_ms FROM responses)
SELECT feed_id, CAST(ds AS DATE) AS ds, status, count(*) AS responses, avg(elapsed_ms) AS mean_elapsed_ms
FROM r GROUP BY feed_id, CAST(ds AS DATE), status
