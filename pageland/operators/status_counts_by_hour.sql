WITH r AS (SELECT DISTINCT response_id, feed_id, status, fetched_at FROM responses)
SELECT feed_id, to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS window_start, status, count(*) AS responses
FROM r GROUP BY 1, 2, 3
