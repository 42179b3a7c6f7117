SELECT 'films.edition_id' AS relation, count(*) AS orphans FROM films c WHERE c.edition_id IS NOT NULL AND c.edition_id NOT IN (SELECT edition_id FROM editions WHERE edition_id IS NOT NULL)
UNION ALL SELECT 'categories.edition_id' AS relation, count(*) AS orphans FROM categories c WHERE c.edition_id IS NOT NULL AND c.edition_id NOT IN (SELECT edition_id FROM editions WHERE edition_id IS NOT NULL)
UNION ALL SELECT 'attendees.accreditation_edition_id' AS relation, count(*) AS orphans FROM attendees c WHERE c.accreditation_edition_id IS NOT NULL AND c.accreditation_edition_id NOT IN (SELECT edition_id FROM editions WHERE edition_id IS NOT NULL)
UNION ALL SELECT 'categories.winner_film_id' AS relation, count(*) AS orphans FROM categories c WHERE c.winner_film_id IS NOT NULL AND c.winner_film_id NOT IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
UNION ALL SELECT 'screenings.film_id' AS relation, count(*) AS orphans FROM screenings c WHERE c.film_id IS NOT NULL AND c.film_id NOT IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
UNION ALL SELECT 'films.category_ids', count(*) FROM (SELECT unnest(category_ids) AS cid FROM films) u WHERE cid IS NOT NULL AND cid NOT IN (SELECT category_id FROM categories)
UNION ALL SELECT 'screenings.room_id' AS relation, count(*) AS orphans FROM screenings c WHERE c.room_id IS NOT NULL AND c.room_id NOT IN (SELECT room_id FROM rooms WHERE room_id IS NOT NULL)
UNION ALL SELECT 'receipts.attendee_id' AS relation, count(*) AS orphans FROM receipts c WHERE c.attendee_id IS NOT NULL AND c.attendee_id NOT IN (SELECT attendee_id FROM attendees WHERE attendee_id IS NOT NULL)
UNION ALL SELECT 'receipts.tariff_id' AS relation, count(*) AS orphans FROM receipts c WHERE c.tariff_id IS NOT NULL AND c.tariff_id NOT IN (SELECT tariff_id FROM tariffs WHERE tariff_id IS NOT NULL)
UNION ALL SELECT 'receipts.screening_id' AS relation, count(*) AS orphans FROM receipts c WHERE c.screening_id IS NOT NULL AND c.screening_id NOT IN (SELECT screening_id FROM screenings WHERE screening_id IS NOT NULL)
UNION ALL SELECT 'access_codes.screening_id' AS relation, count(*) AS orphans FROM access_codes c WHERE c.screening_id IS NOT NULL AND c.screening_id NOT IN (SELECT screening_id FROM screenings WHERE screening_id IS NOT NULL)
UNION ALL SELECT 'receipts.pass_type_id' AS relation, count(*) AS orphans FROM receipts c WHERE c.pass_type_id IS NOT NULL AND c.pass_type_id NOT IN (SELECT pass_type_id FROM pass_types WHERE pass_type_id IS NOT NULL)
UNION ALL SELECT 'access_codes.sale_id' AS relation, count(*) AS orphans FROM access_codes c WHERE c.sale_id IS NOT NULL AND c.sale_id NOT IN (SELECT sale_id FROM receipts WHERE sale_id IS NOT NULL)
UNION ALL SELECT 'categories.winner_competes', count(*) FROM categories c WHERE c.winner_film_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM films f WHERE f.film_id = c.winner_film_id AND list_contains(f.category_ids, c.category_id))
