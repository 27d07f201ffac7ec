WITH e AS (
  SELECT string_split(path, '/') AS parts, is_dir, size_bytes FROM raw_files
), below AS (
  SELECT parts[2] AS conn_id, parts[3] AS ds, size_bytes,
         (len(parts) = 4 AND NOT is_dir AND lower(parts[len(parts)]) LIKE '%.json') AS selected
  FROM e WHERE len(parts) >= 4
)
SELECT conn_id, ds, count(*) AS entries, count(*) FILTER (WHERE selected) AS selected,
       count(*) - count(*) FILTER (WHERE selected) AS skipped,
       count(*) FILTER (WHERE selected AND size_bytes = 0) AS empty_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE selected), 0) AS BIGINT) AS selected_bytes
FROM below GROUP BY conn_id, ds
