WITH r AS (SELECT DISTINCT request_id, attendee_id, pass_type_id, tariff_id, payment_approved FROM box_office_requests WHERE kind = 'pass'),
x AS (SELECT r.request_id,
             CASE WHEN a.attendee_id IS NULL THEN 'attendee_not_found'
                  WHEN p.pass_type_id IS NULL THEN 'pass_type_not_found'
                  WHEN t.tariff_id IS NULL THEN 'tariff_not_found'
                  WHEN r.payment_approved = false THEN 'payment_declined' END AS reason,
             CAST(round(p.base_price * (1 - t.discount_pct / 100), 2) AS DECIMAL(10,2)) AS price, p.accesses
      FROM r LEFT JOIN (SELECT DISTINCT attendee_id FROM attendees) a ON a.attendee_id = r.attendee_id
             LEFT JOIN pass_types p ON p.pass_type_id = r.pass_type_id
             LEFT JOIN tariffs t ON t.tariff_id = r.tariff_id)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN price END AS price_paid,
       CAST(CASE WHEN reason IS NULL THEN accesses ELSE 0 END AS INTEGER) AS codes_granted
FROM x
