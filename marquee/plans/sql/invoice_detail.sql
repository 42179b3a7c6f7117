SELECT r.invoice_number, r.invoiced_at, r.invoice_subtotal AS subtotal, r.invoice_tax AS tax,
       r.invoice_total AS total, r.sale_id, r.sale_type, r.attendee_id, a.first_name || ' ' || a.last_name AS buyer,
       a.email, r.line_code AS code,
       CASE WHEN r.sale_type = 'Abono' THEN p.name || ' · ' || CAST(p.accesses AS VARCHAR) || ' accesos' ELSE f.title END AS concept,
       CASE WHEN r.sale_type = 'Abono' THEN NULL ELSE f.poster END AS poster,
       CASE WHEN r.sale_type = 'Abono' THEN NULL ELSE f.rating END AS rating,
       CASE WHEN r.sale_type = 'Abono' THEN NULL ELSE f.duration_min END AS duration_min,
       CASE WHEN r.sale_type = 'Abono' THEN NULL ELSE s.starts_at END AS showing,
       CASE WHEN r.sale_type = 'Abono' THEN NULL ELSE ro.room_name END AS room_name,
       CASE WHEN r.sale_type = 'Abono' THEN NULL ELSE ro.venue_name END AS venue_name,
       t.name AS tariff, r.payment_method
FROM receipts r JOIN attendees a ON a.attendee_id = r.attendee_id
LEFT JOIN tariffs t ON t.tariff_id = r.tariff_id LEFT JOIN pass_types p ON p.pass_type_id = r.pass_type_id
LEFT JOIN screenings s ON s.screening_id = r.screening_id LEFT JOIN films f ON f.film_id = s.film_id
LEFT JOIN rooms ro ON ro.room_id = s.room_id
WHERE r.invoice_number IS NOT NULL
