WITH r AS (SELECT DISTINCT request_id, screening_id, tariff_id
           FROM box_office_requests WHERE kind = 'ticket')
SELECT r.request_id, s.base_price, t.discount_pct,
       CAST(round(s.base_price * (1 - t.discount_pct / 100), 2) AS DECIMAL(10,2)) AS price,
       CASE WHEN s.screening_id IS NULL THEN 'screening_not_found'
            WHEN t.tariff_id IS NULL THEN 'tariff_not_found' END AS error
FROM r LEFT JOIN screenings s ON s.screening_id = r.screening_id
       LEFT JOIN tariffs t ON t.tariff_id = r.tariff_id
