SELECT feed_id, product, CAST(rank AS INTEGER) AS rank, revenue, records FROM (
  SELECT feed_id, product, revenue, records,
         row_number() OVER (PARTITION BY feed_id ORDER BY revenue DESC, product COLLATE "binary" ASC) AS rank
  FROM (SELECT feed_id, product, CAST(sum(price) AS BIGINT) AS revenue, count(*) AS records
        FROM staged_sales GROUP BY feed_id, product)
) WHERE rank <= 10
