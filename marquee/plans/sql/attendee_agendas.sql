WITH facts AS (
  SELECT attendee_id, screening_id FROM receipts WHERE screening_id IS NOT NULL
  UNION ALL SELECT r.attendee_id, c.screening_id FROM access_codes c JOIN receipts r USING (sale_id) WHERE c.used AND c.screening_id IS NOT NULL),
reg AS (SELECT DISTINCT ON (request_id) * FROM registration_requests WHERE kind = 'event'),
valid AS (SELECT reg.*, row_number() OVER (PARTITION BY event_id ORDER BY request_id) AS place FROM reg
          WHERE attendee_id IN (SELECT attendee_id FROM attendees) AND tariff_id IN (SELECT tariff_id FROM tariffs)),
seats AS (
  SELECT attendee_id, 'screening' AS kind, screening_id AS item_id FROM facts
  UNION ALL SELECT attendee_id, 'event', event_id FROM valid JOIN festival_events e USING (event_id) WHERE place <= e.seats_left),
items AS (
  SELECT 'screening' AS kind, screening_id AS item_id, title, venue_id, starts_at, starts_at + to_minutes(CAST(duration_min AS BIGINT)) AS ends_at
  FROM screenings LEFT JOIN films USING (film_id) LEFT JOIN rooms USING (room_id)
  UNION ALL SELECT 'event', event_id, name, venue_id, starts_at, starts_at + to_minutes(CAST(duration_min AS BIGINT)) FROM festival_events),
a AS (SELECT attendee_id, kind, item_id, count(*) AS seats, any_value(title) AS title, any_value(venue_id) AS venue_id,
             any_value(starts_at) AS starts_at, any_value(ends_at) AS ends_at
      FROM seats JOIN items USING (kind, item_id) WHERE attendee_id IN (SELECT attendee_id FROM attendees) GROUP BY ALL)
SELECT a.*, EXISTS (SELECT 1 FROM a b WHERE b.attendee_id = a.attendee_id AND (b.kind, b.item_id) <> (a.kind, a.item_id)
                    AND b.starts_at < a.ends_at AND b.ends_at > a.starts_at) AS clash FROM a
