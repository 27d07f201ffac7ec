WITH items AS (SELECT DISTINCT client, purchase_date, product FROM staged_sales WHERE client <> ''),
pairs AS (
  SELECT a.product, b.product AS other_product, count(*) AS together
  FROM items a JOIN items b ON a.client = b.client AND a.purchase_date = b.purchase_date AND a.product <> b.product
  GROUP BY ALL
), ranked AS (
  SELECT product, row_number() OVER (PARTITION BY product ORDER BY together DESC, other_product)::INT AS rank, other_product, together
  FROM pairs
)
SELECT product, rank, other_product, together, (SELECT count(*) FROM items i WHERE i.product = ranked.product) AS baskets
FROM ranked WHERE rank <= 5
