WITH marks AS (
  SELECT feed_id, ds, arg_max(records, (loaded_at, audit_id)) AS audit_records FROM audit_marks GROUP BY feed_id, ds
), staged AS (SELECT feed_id, ds, count(*) AS staged_records FROM staged_sales GROUP BY feed_id, ds),
pairs AS (
  SELECT coalesce(m.feed_id, s.feed_id) AS feed_id, coalesce(m.ds, s.ds) AS ds,
         CAST(m.audit_records AS BIGINT) AS audit_records, s.staged_records
  FROM marks m FULL OUTER JOIN staged s ON m.feed_id = s.feed_id AND m.ds = s.ds
)
SELECT feed_id, ds, audit_records, coalesce(staged_records, 0) AS staged_records,
       CASE WHEN audit_records IS NULL THEN 'no_mark'
            WHEN audit_records > 0 AND staged_records IS NULL THEN 'no_data'
            ELSE 'count_mismatch' END AS issue
FROM pairs WHERE audit_records IS NULL OR audit_records <> coalesce(staged_records, 0)
