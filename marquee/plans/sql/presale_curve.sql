WITH x AS (
  SELECT e.year AS edition, CAST(date_diff('day', CAST(r.sold_at AS DATE), e.starts_on) AS INTEGER) AS days_before, r.price_paid
  FROM receipts r JOIN screenings s ON s.screening_id = r.screening_id
  JOIN films f ON f.film_id = s.film_id JOIN editions e ON e.edition_id = f.edition_id
  WHERE r.screening_id IS NOT NULL),
g AS (SELECT edition, days_before, count(*) AS tickets, CAST(sum(price_paid) AS DECIMAL(20,2)) AS revenue FROM x GROUP BY 1, 2)
SELECT edition, days_before, tickets, revenue,
       CAST(sum(tickets) OVER (PARTITION BY edition ORDER BY days_before DESC) AS BIGINT) AS cumulative_tickets
FROM g
