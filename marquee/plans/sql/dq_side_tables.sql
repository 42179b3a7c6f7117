WITH q AS (SELECT DISTINCT ON (request_id) * FROM registration_requests)
SELECT 'events_kind' AS rule, 'festival_events' AS table_name, count(*) AS violations FROM festival_events WHERE lower(rtrim(kind)) NOT IN ('masterclass', 'taller', 'coctel')
UNION ALL SELECT 'events_fee', 'festival_events', count(*) FROM festival_events WHERE fee < 0
UNION ALL SELECT 'events_seats', 'festival_events', count(*) FROM festival_events WHERE seats_left < 0 OR seats_left > capacity
UNION ALL SELECT 'sponsorships_kind', 'sponsorships', count(*) FROM sponsorships WHERE lower(rtrim(kind)) NOT IN ('economica', 'especie')
UNION ALL SELECT 'sponsorships_amount', 'sponsorships', count(*) FROM sponsorships WHERE lower(rtrim(kind)) <> 'especie' AND amount IS NULL
UNION ALL SELECT 'festival_events.edition_id', 'festival_events', count(*) FROM festival_events WHERE edition_id IS NOT NULL AND edition_id NOT IN (SELECT edition_id FROM editions WHERE edition_id IS NOT NULL)
UNION ALL SELECT 'festival_events.venue_id', 'festival_events', count(*) FROM festival_events WHERE venue_id IS NOT NULL AND venue_id NOT IN (SELECT venue_id FROM rooms WHERE venue_id IS NOT NULL)
UNION ALL SELECT 'sponsorships.edition_id', 'sponsorships', count(*) FROM sponsorships WHERE edition_id IS NOT NULL AND edition_id NOT IN (SELECT edition_id FROM editions WHERE edition_id IS NOT NULL)
UNION ALL SELECT 'registration_requests.attendee_id', 'registration_requests', count(*) FROM q WHERE attendee_id IS NOT NULL AND attendee_id NOT IN (SELECT attendee_id FROM attendees WHERE attendee_id IS NOT NULL)
UNION ALL SELECT 'registration_requests.event_id', 'registration_requests', count(*) FROM q WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM festival_events WHERE event_id IS NOT NULL)
UNION ALL SELECT 'registration_requests.tariff_id', 'registration_requests', count(*) FROM q WHERE tariff_id IS NOT NULL AND tariff_id NOT IN (SELECT tariff_id FROM tariffs WHERE tariff_id IS NOT NULL)
UNION ALL SELECT 'schedule_changes.screening_id', 'schedule_changes', count(*) FROM schedule_changes WHERE screening_id IS NOT NULL AND screening_id NOT IN (SELECT screening_id FROM screenings WHERE screening_id IS NOT NULL)
UNION ALL SELECT 'schedule_changes.room_id', 'schedule_changes', count(*) FROM schedule_changes WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM rooms WHERE room_id IS NOT NULL)
UNION ALL SELECT 'schedule_changes.film_id', 'schedule_changes', count(*) FROM schedule_changes WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
