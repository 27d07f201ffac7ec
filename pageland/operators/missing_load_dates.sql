WITH served AS (
  SELECT feed_id, CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(coalesce(end_date, DATE '2023-08-08') AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS ds
  FROM feeds WHERE start_date <= coalesce(end_date, DATE '2023-08-08')
)
SELECT feed_id, ds FROM served s
WHERE NOT EXISTS (SELECT 1 FROM audit_marks a WHERE a.feed_id = s.feed_id AND a.ds = s.ds)
