SELECT r.attendee_id, r.sale_id, r.sold_at, r.sale_type,
       CASE WHEN r.sale_type = 'Abono' THEN p.name || ' · ' || CAST(p.accesses AS VARCHAR) || ' accesos' ELSE f.title END AS concept,
       CASE WHEN r.sale_type = 'Abono' THEN NULL ELSE s.starts_at END AS showing,
       r.line_code AS code, t.name AS tariff, r.price_paid
FROM receipts r JOIN tariffs t ON t.tariff_id = r.tariff_id
LEFT JOIN pass_types p ON p.pass_type_id = r.pass_type_id
LEFT JOIN screenings s ON s.screening_id = r.screening_id LEFT JOIN films f ON f.film_id = s.film_id
WHERE r.sale_type <> 'Abono' OR p.pass_type_id IS NOT NULL
