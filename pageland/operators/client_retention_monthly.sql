WITH clients AS (
  SELECT client, date_trunc('month', min(ds))::DATE AS cohort FROM staged_sales WHERE client <> '' GROUP BY client
), sizes AS (SELECT cohort, count(*) AS cohort_clients FROM clients GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, date_trunc('month', ds)::DATE)::INT AS months_later,
       any_value(cohort_clients) AS cohort_clients, count(DISTINCT client) AS active_clients, sum(price)::BIGINT AS revenue
FROM staged_sales JOIN clients USING (client) JOIN sizes USING (cohort)
GROUP BY ALL
