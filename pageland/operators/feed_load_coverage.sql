WITH served AS (
  SELECT feed_id, CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(coalesce(end_date, DATE '2023-08-08') AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS ds
  FROM feeds WHERE start_date <= coalesce(end_date, DATE '2023-08-08')
), marked AS (SELECT DISTINCT feed_id, ds FROM audit_marks)
SELECT s.feed_id, count(*) AS served_days, count(m.ds) AS loaded_days, count(*) - count(m.ds) AS missing_days,
       max(m.ds) AS last_loaded_ds
FROM served s LEFT JOIN marked m ON m.feed_id = s.feed_id AND m.ds = s.ds
GROUP BY s.feed_id
