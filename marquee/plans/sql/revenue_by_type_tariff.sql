SELECT r.sale_type, t.name AS tariff, count(*) AS units, CAST(sum(r.price_paid) AS DECIMAL(20,2)) AS total
FROM receipts r JOIN tariffs t ON t.tariff_id = r.tariff_id GROUP BY 1, 2
