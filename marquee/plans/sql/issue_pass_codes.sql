WITH r AS (SELECT DISTINCT request_id, attendee_id, pass_type_id, tariff_id, payment_approved FROM box_office_requests WHERE kind = 'pass'),
x AS (SELECT r.request_id,
             CASE WHEN a.attendee_id IS NULL THEN 'attendee_not_found'
                  WHEN p.pass_type_id IS NULL THEN 'pass_type_not_found'
                  WHEN t.tariff_id IS NULL THEN 'tariff_not_found'
                  WHEN r.payment_approved = false THEN 'payment_declined' END AS reason,
             CAST(round(p.base_price * (1 - t.discount_pct / 100), 2) AS DECIMAL(10,2)) AS price, p.accesses
      FROM r LEFT JOIN (SELECT DISTINCT attendee_id FROM attendees) a ON a.attendee_id = r.attendee_id
             LEFT JOIN pass_types p ON p.pass_type_id = r.pass_type_id
             LEFT JOIN tariffs t ON t.tariff_id = r.tariff_id),
req AS (SELECT DISTINCT request_id, pass_type_id FROM box_office_requests WHERE kind = 'pass'),
acc AS (SELECT x.request_id, req.pass_type_id, x.accesses,
               (SELECT max(sale_id) FROM receipts) + row_number() OVER (ORDER BY x.request_id) AS sale_id
        FROM x JOIN req USING (request_id) WHERE x.reason IS NULL)
SELECT request_id, sale_id, pass_type_id, 'ABO-' || lpad(CAST(sale_id AS VARCHAR), 6, '0') AS pass_code,
       CAST(serial AS INTEGER) AS serial,
       'ACC-' || lpad(CAST(sale_id AS VARCHAR), 4, '0') || '-' || lpad(CAST(serial AS VARCHAR), 3, '0') AS code,
       false AS used
FROM acc, generate_series(1, accesses) AS g(serial)
