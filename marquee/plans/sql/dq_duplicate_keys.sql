SELECT 'editions.edition_id' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM editions WHERE edition_id IS NOT NULL GROUP BY edition_id HAVING count(*) > 1)
UNION ALL SELECT 'tariffs.tariff_id' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM tariffs WHERE tariff_id IS NOT NULL GROUP BY tariff_id HAVING count(*) > 1)
UNION ALL SELECT 'pass_types.pass_type_id' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM pass_types WHERE pass_type_id IS NOT NULL GROUP BY pass_type_id HAVING count(*) > 1)
UNION ALL SELECT 'categories.category_id' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1)
UNION ALL SELECT 'rooms.room_id' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM rooms WHERE room_id IS NOT NULL GROUP BY room_id HAVING count(*) > 1)
UNION ALL SELECT 'films.film_id' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM films WHERE film_id IS NOT NULL GROUP BY film_id HAVING count(*) > 1)
UNION ALL SELECT 'screenings.screening_id' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM screenings WHERE screening_id IS NOT NULL GROUP BY screening_id HAVING count(*) > 1)
UNION ALL SELECT 'attendees.attendee_id' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM attendees WHERE attendee_id IS NOT NULL GROUP BY attendee_id HAVING count(*) > 1)
UNION ALL SELECT 'receipts.sale_id' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM receipts WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1)
UNION ALL SELECT 'access_codes.code_id' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM access_codes WHERE code_id IS NOT NULL GROUP BY code_id HAVING count(*) > 1)
UNION ALL SELECT 'editions.year' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM editions WHERE year IS NOT NULL GROUP BY year HAVING count(*) > 1)
UNION ALL SELECT 'tariffs.name' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM tariffs WHERE name IS NOT NULL GROUP BY strip_accents(lower(rtrim(name))) HAVING count(*) > 1)
UNION ALL SELECT 'pass_types.name' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM pass_types WHERE name IS NOT NULL GROUP BY strip_accents(lower(rtrim(name))) HAVING count(*) > 1)
UNION ALL SELECT 'categories.edition_id+name' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM categories WHERE edition_id IS NOT NULL AND name IS NOT NULL GROUP BY edition_id, strip_accents(lower(rtrim(name))) HAVING count(*) > 1)
UNION ALL SELECT 'rooms.venue_id+room_name' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM rooms WHERE venue_id IS NOT NULL AND room_name IS NOT NULL GROUP BY venue_id, strip_accents(lower(rtrim(room_name))) HAVING count(*) > 1)
UNION ALL SELECT 'attendees.email' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM attendees WHERE email IS NOT NULL GROUP BY strip_accents(lower(rtrim(email))) HAVING count(*) > 1)
UNION ALL SELECT 'attendees.username' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM attendees WHERE username IS NOT NULL GROUP BY strip_accents(lower(rtrim(username))) HAVING count(*) > 1)
UNION ALL SELECT 'receipts.line_code' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM receipts WHERE line_code IS NOT NULL GROUP BY strip_accents(lower(rtrim(line_code))) HAVING count(*) > 1)
UNION ALL SELECT 'receipts.invoice_number' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM receipts WHERE invoice_number IS NOT NULL GROUP BY strip_accents(lower(rtrim(invoice_number))) HAVING count(*) > 1)
UNION ALL SELECT 'access_codes.code' AS key_name, count(*) AS duplicate_values, coalesce(sum(k), 0) AS rows_involved FROM (SELECT count(*) AS k FROM access_codes WHERE code IS NOT NULL GROUP BY strip_accents(lower(rtrim(code))) HAVING count(*) > 1)
