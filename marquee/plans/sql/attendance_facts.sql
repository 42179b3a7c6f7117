WITH seats AS (
  SELECT 'ticket' AS source, sale_id AS source_id, screening_id, attendee_id, price_paid FROM receipts
  UNION ALL
  SELECT 'code', code_id, c.screening_id, r.attendee_id, NULL
  FROM access_codes c LEFT JOIN receipts r USING (sale_id) WHERE used)
SELECT source, source_id, screening_id, s.film_id, edition_id, s.room_id, venue_id, starts_at::DATE AS day,
       attendee_id, price_paid
FROM seats JOIN screenings s USING (screening_id) LEFT JOIN films f ON f.film_id = s.film_id
LEFT JOIN rooms r ON r.room_id = s.room_id
