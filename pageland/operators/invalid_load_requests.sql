WITH r AS (
  SELECT request_id, feed_id, start_date, end_date,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND strftime(try_strptime(start_date, '%Y-%m-%d'), '%Y-%m-%d') = start_date
              THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND strftime(try_strptime(end_date, '%Y-%m-%d'), '%Y-%m-%d') = end_date
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
  FROM load_requests
)
SELECT request_id, feed_id,
       CASE WHEN feed_id NOT IN (SELECT feed_id FROM feeds) THEN 'unknown_feed'
            WHEN s IS NULL OR (end_date IS NOT NULL AND e IS NULL) THEN 'bad_date'
            ELSE 'start_after_end' END AS reason
FROM r
WHERE feed_id NOT IN (SELECT feed_id FROM feeds) OR s IS NULL OR (end_date IS NOT NULL AND e IS NULL)
   OR (end_date IS NOT NULL AND s > e)
