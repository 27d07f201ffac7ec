WITH r AS (SELECT DISTINCT response_id, run_id, page, feed_id, ds, attempt, status, fetched_at FROM responses)
SELECT run_id, page, min(feed_id) AS feed_id, CAST(min(ds) AS DATE) AS ds,
       CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
       arg_min_null(status, attempt) AS first_status, arg_max_null(status, attempt) AS final_status,
       (epoch_us(arg_max(fetched_at, attempt)) - epoch_us(arg_min(fetched_at, attempt))) / 1e6 AS retry_seconds
FROM r GROUP BY run_id, page HAVING count(DISTINCT attempt) >= 2
