WITH e AS (
  SELECT path, string_split(path, '/') AS parts, is_dir FROM raw_files
), f AS (
  SELECT path, parts[2] AS conn_id, parts[3] AS ds, parts[4] AS name
  FROM e WHERE len(parts) = 4 AND NOT is_dir AND lower(parts[4]) LIKE '%.json'
), s AS (
  SELECT path, conn_id, ds,
         CASE WHEN regexp_matches(name, '^\.*[^.].*\.[^.]*$') THEN regexp_extract(name, '^(\.*[^.].*)\.[^.]*$', 1) ELSE name END AS source_stem
  FROM f
)
SELECT path, conn_id, ds, source_stem,
       TRY_CAST(nullif(regexp_extract(source_stem, '^sales_[0-9]{4}-[0-9]{2}-[0-9]{2}_([0-9]+)$', 1), '') AS INTEGER) AS page
FROM s
