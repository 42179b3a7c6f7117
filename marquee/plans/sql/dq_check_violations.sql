SELECT 'editions_dates' AS rule, 'editions' AS table_name, count(*) FILTER (WHERE NOT coalesce(ends_on >= starts_on, true)) AS violations FROM editions
UNION ALL SELECT 'editions_year', 'editions', count(*) FILTER (WHERE NOT coalesce(year BETWEEN 1990 AND 2100, true)) FROM editions
UNION ALL SELECT 'films_duration', 'films', count(*) FILTER (WHERE NOT coalesce(duration_min > 0, true)) FROM films
UNION ALL SELECT 'films_year', 'films', count(*) FILTER (WHERE NOT coalesce(production_year BETWEEN 1890 AND 2100, true)) FROM films
UNION ALL SELECT 'rooms_capacity', 'rooms', count(*) FILTER (WHERE NOT coalesce(capacity > 0, true)) FROM rooms
UNION ALL SELECT 'screenings_price', 'screenings', count(*) FILTER (WHERE NOT coalesce(base_price >= 0, true)) FROM screenings
UNION ALL SELECT 'screenings_seats', 'screenings', count(*) FILTER (WHERE NOT coalesce(seats_left >= 0, true)) FROM screenings
UNION ALL SELECT 'receipts_total', 'receipts', count(*) FILTER (WHERE NOT coalesce(total >= 0, true)) FROM receipts
UNION ALL SELECT 'receipts_price', 'receipts', count(*) FILTER (WHERE NOT coalesce(price_paid >= 0, true)) FROM receipts
UNION ALL SELECT 'receipts_payment', 'receipts', count(*) FILTER (WHERE NOT coalesce(payment_amount >= 0, true)) FROM receipts
UNION ALL SELECT 'tariffs_discount', 'tariffs', count(*) FILTER (WHERE NOT coalesce(discount_pct BETWEEN 0 AND 100, true)) FROM tariffs
UNION ALL SELECT 'pass_types_price', 'pass_types', count(*) FILTER (WHERE NOT coalesce(base_price >= 0, true)) FROM pass_types
UNION ALL SELECT 'pass_types_accesses', 'pass_types', count(*) FILTER (WHERE NOT coalesce(accesses > 0, true)) FROM pass_types
UNION ALL SELECT 'codes_use', 'access_codes', count(*) FILTER (WHERE NOT coalesce(used OR screening_id IS NULL, true)) FROM access_codes
