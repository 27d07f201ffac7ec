WITH firsts AS (SELECT client, min(ds) AS ds FROM staged_sales WHERE client <> '' GROUP BY client),
dates AS (SELECT DISTINCT ds FROM staged_sales)
SELECT d.ds,
       (SELECT count(*) FROM firsts f WHERE f.ds = d.ds) AS new_clients,
       (SELECT count(DISTINCT client) FROM staged_sales s WHERE s.ds = d.ds AND s.client <> '') AS active_clients
FROM dates d
