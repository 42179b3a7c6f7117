SELECT 'editions' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE coalesce(ends_on >= starts_on, true) AND coalesce(year BETWEEN 1990 AND 2100, true)) AS rows_kept, count(*) FILTER (WHERE NOT (coalesce(ends_on >= starts_on, true) AND coalesce(year BETWEEN 1990 AND 2100, true))) AS rows_quarantined FROM editions
UNION ALL SELECT 'tariffs' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE coalesce(discount_pct BETWEEN 0 AND 100, true)) AS rows_kept, count(*) FILTER (WHERE NOT (coalesce(discount_pct BETWEEN 0 AND 100, true))) AS rows_quarantined FROM tariffs
UNION ALL SELECT 'pass_types' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE coalesce(base_price >= 0, true) AND coalesce(accesses > 0, true)) AS rows_kept, count(*) FILTER (WHERE NOT (coalesce(base_price >= 0, true) AND coalesce(accesses > 0, true))) AS rows_quarantined FROM pass_types
UNION ALL SELECT 'categories' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE true) AS rows_kept, count(*) FILTER (WHERE NOT (true)) AS rows_quarantined FROM categories
UNION ALL SELECT 'rooms' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE coalesce(capacity > 0, true)) AS rows_kept, count(*) FILTER (WHERE NOT (coalesce(capacity > 0, true))) AS rows_quarantined FROM rooms
UNION ALL SELECT 'films' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE coalesce(duration_min > 0, true) AND coalesce(production_year BETWEEN 1890 AND 2100, true) AND coalesce(lower(rtrim(rating)) IN ('tp', '7+', '12+', '16+', '18+'), true) AND coalesce(lower(rtrim(format)) IN ('digital', '35mm', 'imax'), true) AND coalesce(lower(rtrim(status)) IN ('postulada', 'seleccionada', 'rechazada', 'premiada'), true)) AS rows_kept, count(*) FILTER (WHERE NOT (coalesce(duration_min > 0, true) AND coalesce(production_year BETWEEN 1890 AND 2100, true) AND coalesce(lower(rtrim(rating)) IN ('tp', '7+', '12+', '16+', '18+'), true) AND coalesce(lower(rtrim(format)) IN ('digital', '35mm', 'imax'), true) AND coalesce(lower(rtrim(status)) IN ('postulada', 'seleccionada', 'rechazada', 'premiada'), true))) AS rows_quarantined FROM films
UNION ALL SELECT 'screenings' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE coalesce(base_price >= 0, true) AND coalesce(seats_left >= 0, true)) AS rows_kept, count(*) FILTER (WHERE NOT (coalesce(base_price >= 0, true) AND coalesce(seats_left >= 0, true))) AS rows_quarantined FROM screenings
UNION ALL SELECT 'attendees' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE true) AS rows_kept, count(*) FILTER (WHERE NOT (true)) AS rows_quarantined FROM attendees
UNION ALL SELECT 'receipts' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE coalesce(total >= 0, true) AND coalesce(price_paid >= 0, true) AND coalesce(payment_amount >= 0, true)) AS rows_kept, count(*) FILTER (WHERE NOT (coalesce(total >= 0, true) AND coalesce(price_paid >= 0, true) AND coalesce(payment_amount >= 0, true))) AS rows_quarantined FROM receipts
UNION ALL SELECT 'access_codes' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE coalesce(used OR screening_id IS NULL, true)) AS rows_kept, count(*) FILTER (WHERE NOT (coalesce(used OR screening_id IS NULL, true))) AS rows_quarantined FROM access_codes
UNION ALL SELECT 'box_office_requests' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE true) AS rows_kept, count(*) FILTER (WHERE NOT (true)) AS rows_quarantined FROM box_office_requests
UNION ALL SELECT 'rating_requests' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE true) AS rows_kept, count(*) FILTER (WHERE NOT (true)) AS rows_quarantined FROM rating_requests
