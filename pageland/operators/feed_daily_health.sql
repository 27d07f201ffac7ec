WITH r AS (SELECT DISTINCT response_id, feed_id, status, attempt, elapsed_ms, fetched_at FROM responses)
SELECT r.feed_id, CAST(to_timestamp(epoch_us(r.fetched_at) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS requests,
       count(*) FILTER (WHERE r.status = 200) AS ok,
       count(*) FILTER (WHERE r.status IS NULL OR (r.status <> 200 AND NOT coalesce(list_contains(f.end_statuses, r.status), false))) AS errors,
       count(*) FILTER (WHERE r.status IS NULL) AS timeouts,
       count(*) FILTER (WHERE r.attempt > 1) AS retries,
       avg(r.elapsed_ms) AS mean_elapsed_ms, max(r.elapsed_ms) AS max_elapsed_ms
FROM r LEFT JOIN feeds f USING (feed_id)
GROUP BY 1, 2
