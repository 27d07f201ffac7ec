SELECT response_id, min(run_id) AS run_id, min(feed_id) AS feed_id, count(*) AS copies
FROM responses GROUP BY response_id HAVING count(*) >= 2
