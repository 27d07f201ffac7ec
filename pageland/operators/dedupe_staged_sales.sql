SELECT ds, feed_id, source_stem, client, purchase_date, product, price, max(loaded_at) AS loaded_at
FROM staged_sales GROUP BY ds, feed_id, source_stem, client, purchase_date, product, price
