SELECT ds, feed_id, source_stem, client, purchase_date, product, price, count(*) AS copies
FROM staged_sales GROUP BY ds, feed_id, source_stem, client, purchase_date, product, price
HAVING count(*) >= 2
