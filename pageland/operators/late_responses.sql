WITH r AS (SELECT DISTINCT response_id, run_id, feed_id, CAST(ds AS DATE) AS ds, fetched_at FROM responses)
SELECT feed_id, ds, count(DISTINCT response_id) AS late_responses, count(DISTINCT run_id) AS late_runs,
       min(fetched_at) AS first_late_at
FROM r WHERE epoch_us(fetched_at) >= (CAST(epoch(CAST(ds AS TIMESTAMP)) AS BIGINT) + 2 * 86400) * 1000000
GROUP BY feed_id, ds
