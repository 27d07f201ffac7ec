SELECT ds, feed_id, source_stem, client, purchase_date, product, price, loaded_at
FROM staged_sales WHERE ds BETWEEN DATE '2022-08-09' AND DATE '2023-02-08'
